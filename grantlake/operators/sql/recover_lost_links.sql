, mentions AS (
    SELECT 'inventor' AS kind, patent_id, inventor_sequence AS sequence, inventor_id AS id,
        coalesce(raw_inventor_name_first, '') || ' ' || coalesce(raw_inventor_name_last, '') AS printed
    FROM inventor_mentions
    UNION ALL
    SELECT 'company', patent_id, assignee_sequence, assignee_id, coalesce(raw_assignee_organization, '')
    FROM assignee_mentions
),
named AS (
    SELECT *, trim(regexp_replace(lower(printed), '[^\pL\pN]+', ' ', 'g')) AS name FROM mentions
),
known AS (
    SELECT kind, name, count(DISTINCT id) AS n, min(id) AS id FROM named WHERE id IS NOT NULL AND name <> '' GROUP BY kind, name
)
SELECT DISTINCT l.kind, l.patent_id, l.sequence, l.name, coalesce(k.n, 0) AS candidates, CASE WHEN k.n = 1 THEN k.id END AS found_id
FROM named l LEFT JOIN known k ON k.kind = l.kind AND k.name = l.name
WHERE l.id IS NULL AND l.patent_id IN (SELECT patent_id FROM patents)
