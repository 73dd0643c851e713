, corpus AS (
    SELECT patent_id, title, trim(title || ' ' || abstract, (SELECT c FROM ws)) AS text
    FROM patents WHERE length(trim(title || ' ' || abstract)) > 4
),
folded AS (
    SELECT patent_id,
        regexp_replace(regexp_replace(lower(text), '[^\x00-\x7F\pL\pN]', ' ', 'g'), '[^\x00-\x7F]', '_', 'g') AS t
    FROM corpus
),
tokens AS (
    SELECT patent_id, term, count(*) AS n FROM (
        SELECT patent_id, unnest(regexp_extract_all(t, '\b[a-z][a-z0-9\-]{2,}\b')) AS term FROM folded
    )
    WHERE term NOT IN (/*STOP_WORDS*/)
    GROUP BY patent_id, term
)
SELECT patent_id, term, n FROM tokens
