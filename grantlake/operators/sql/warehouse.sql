-- The cleaned warehouse tables, computed from the raw extracts (DuckDB).
-- Shared prefix of the reference SQL of every warehouse query.
WITH
ws AS (
    -- the characters Python's str.strip() removes
    SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31)
        || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195)
        || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202)
        || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS c
),
g AS (
    SELECT
        trim(patent_id, (SELECT c FROM ws)) AS patent_id,
        trim(coalesce(patent_title, ''), (SELECT c FROM ws)) AS title,
        trim(coalesce(patent_abstract, ''), (SELECT c FROM ws)) AS abstract,
        CASE WHEN regexp_full_match(patent_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
             THEN CAST(try_strptime(patent_date, '%Y-%m-%d') AS DATE) END AS filing_date,
        patent_id AS raw_id, patent_date AS raw_date, patent_title AS raw_title
    FROM grants
),
g_valid AS (
    SELECT * FROM g
    WHERE year(filing_date) BETWEEN 2020 AND 2024 AND patent_id IS NOT NULL AND patent_id <> ''
),
g_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY patent_id
        ORDER BY title, abstract, filing_date, raw_id, raw_date, raw_title NULLS FIRST) AS rn
    FROM g_valid
),
patents AS (
    SELECT patent_id, title, abstract, filing_date, CAST(year(filing_date) AS INTEGER) AS year
    FROM g_ranked WHERE rn = 1
),
loc AS (
    SELECT location_id, max(upper(trim(disambig_country, (SELECT c FROM ws)))) AS country
    FROM locations
    WHERE trim(disambig_country, (SELECT c FROM ws)) <> ''
    GROUP BY location_id
),
il AS (
    SELECT patent_id, inventor_id, location_id FROM (
        SELECT patent_id, inventor_id, location_id,
            row_number() OVER (
                PARTITION BY patent_id, inventor_id
                ORDER BY TRY_CAST(trim(inventor_sequence, (SELECT c FROM ws)) AS BIGINT) NULLS LAST,
                         location_id NULLS LAST) AS rn
        FROM inventor_mentions
        WHERE inventor_id IS NOT NULL AND patent_id IN (SELECT patent_id FROM patents)
    ) WHERE rn = 1
),
lc AS (
    SELECT il.patent_id, il.inventor_id, loc.country
    FROM il LEFT JOIN loc ON loc.location_id = il.location_id
),
modal AS (
    SELECT inventor_id, country FROM (
        SELECT inventor_id, country,
            row_number() OVER (PARTITION BY inventor_id ORDER BY count(*) DESC, country) AS rn
        FROM lc WHERE country IS NOT NULL
        GROUP BY inventor_id, country
    ) WHERE rn = 1
),
inv_named AS (
    SELECT inventor_id,
        array_to_string(list_transform(
            regexp_extract_all(
                trim(coalesce(disambig_inventor_name_first, '') || ' ' || coalesce(disambig_inventor_name_last, ''),
                     (SELECT c FROM ws)),
                '(\pL+|\PL+)'),
            lambda x: upper(x[1]) || lower(x[2:])), '') AS name
    FROM inventor_names
    WHERE inventor_id IN (SELECT inventor_id FROM il)
),
inventors AS (
    SELECT n.inventor_id, n.name, coalesce(m.country, '') AS country
    FROM (SELECT inventor_id, min(name) AS name FROM inv_named WHERE name <> '' GROUP BY inventor_id) n
    LEFT JOIN modal m ON m.inventor_id = n.inventor_id
),
cl AS (
    SELECT DISTINCT patent_id, assignee_id AS company_id
    FROM assignee_mentions
    WHERE assignee_id IS NOT NULL AND patent_id IN (SELECT patent_id FROM patents)
),
companies AS (
    SELECT company_id, name FROM (
        SELECT assignee_id AS company_id,
            trim(min(disambig_assignee_organization), (SELECT c FROM ws)) AS name
        FROM assignee_names
        WHERE disambig_assignee_organization IS NOT NULL AND assignee_id IN (SELECT company_id FROM cl)
        GROUP BY assignee_id
    ) WHERE name <> ''
),
cpc_sections AS (
    SELECT * FROM (VALUES
        ('A', 'Human Necessities'),
        ('B', 'Performing Operations; Transporting'),
        ('C', 'Chemistry; Metallurgy'),
        ('D', 'Textiles; Paper'),
        ('E', 'Fixed Constructions'),
        ('F', 'Mechanical Engineering; Lighting; Heating; Weapons; Blasting'),
        ('G', 'Physics'),
        ('H', 'Electricity'),
        ('Y', 'General Tagging of New Technologies')
    ) AS t(section_code, description)
),
patent_cpc AS (
    SELECT patent_id, upper(trim(cpc_section, (SELECT c FROM ws))) AS section_code, cpc_subclass AS subclass
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY patent_id, cpc_subclass
            ORDER BY TRY_CAST(trim(cpc_sequence, (SELECT c FROM ws)) AS BIGINT) NULLS LAST, cpc_section) AS rn
        FROM cpc_current
        WHERE cpc_section IS NOT NULL AND patent_id IN (SELECT patent_id FROM patents)
    )
    WHERE rn = 1 AND upper(trim(cpc_section, (SELECT c FROM ws))) IN ('A', 'B', 'C', 'D', 'E', 'F', 'G', 'H', 'Y')
),
patent_inventor AS (
    SELECT patent_id, inventor_id FROM il WHERE inventor_id IN (SELECT inventor_id FROM inventors)
),
patent_company AS (
    SELECT patent_id, company_id FROM cl WHERE company_id IN (SELECT company_id FROM companies)
)
