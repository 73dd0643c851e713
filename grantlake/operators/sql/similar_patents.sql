, corpus AS (
    SELECT patent_id, title, year, trim(title || ' ' || abstract, (SELECT c FROM ws)) AS text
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
),
n_docs AS (SELECT count(*) AS n FROM corpus),
usable AS (
    SELECT term, ln((1 + (SELECT n FROM n_docs)) / (1 + count(*))) + 1 AS idf
    FROM tokens GROUP BY term HAVING count(*) <= 0.92 * (SELECT n FROM n_docs)
),
raw_weights AS (SELECT patent_id, term, (1 + ln(n)) * idf AS w FROM tokens JOIN usable USING (term)),
weights AS (SELECT patent_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY patent_id)) AS w FROM raw_weights),
chosen AS (SELECT term, w FROM weights WHERE patent_id = (SELECT min(patent_id) FROM corpus)),
scores AS (
    SELECT patent_id, sum(weights.w * chosen.w) AS similarity FROM weights JOIN chosen USING (term)
    WHERE patent_id <> (SELECT min(patent_id) FROM corpus) GROUP BY patent_id
)
SELECT row_number() OVER (ORDER BY round(similarity, 9) DESC, patent_id) AS position, patent_id, title, year, similarity
FROM scores JOIN corpus USING (patent_id) ORDER BY position LIMIT 20
