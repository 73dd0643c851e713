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
),
n_docs AS (SELECT count(*) AS n FROM corpus),
stats AS (SELECT term, count(*) AS df, CAST(sum(n) AS BIGINT) AS total FROM tokens GROUP BY term),
vocab AS (
    SELECT term, df, total, ln((1 + (SELECT n FROM n_docs)) / (1 + df)) + 1 AS idf
    FROM stats WHERE df <= 0.92 * (SELECT n FROM n_docs)
    ORDER BY total DESC, term LIMIT 120
),
w AS (
    SELECT t.patent_id, t.term, (1 + ln(t.n)) * v.idf AS w FROM tokens t JOIN vocab v ON v.term = t.term
),
weights AS (
    SELECT patent_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY patent_id)) AS tfidf
    FROM w WHERE (SELECT n FROM n_docs) >= 8
)
SELECT term, mean_tfidf FROM (
    SELECT term, sum(tfidf) / (SELECT n FROM n_docs) AS mean_tfidf FROM weights GROUP BY term
)
ORDER BY round(mean_tfidf, 9) DESC, term LIMIT 20
