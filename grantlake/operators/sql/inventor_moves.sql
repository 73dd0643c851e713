, valued AS (
    SELECT pi.inventor_id, 'country' AS kind, pi.patent_id, lc.country AS value
    FROM patent_inventor pi JOIN lc ON lc.patent_id = pi.patent_id AND lc.inventor_id = pi.inventor_id
    WHERE lc.country IS NOT NULL
    UNION ALL
    SELECT pi.inventor_id, 'company', pi.patent_id, o.company_id
    FROM patent_inventor pi
    JOIN (SELECT patent_id, min(company_id) AS company_id FROM patent_company GROUP BY patent_id HAVING count(*) = 1) o
        ON o.patent_id = pi.patent_id
),
placed AS (
    SELECT v.*, p.filing_date,
        row_number() OVER (PARTITION BY inventor_id, kind ORDER BY p.filing_date, v.patent_id)
        - row_number() OVER (PARTITION BY inventor_id, kind, value ORDER BY p.filing_date, v.patent_id) AS island
    FROM valued v JOIN patents p ON p.patent_id = v.patent_id
),
runs AS (
    SELECT inventor_id, kind, value, min(filing_date) AS first_date, max(filing_date) AS last_date,
        count(*) AS patent_count, min((filing_date, patent_id)) AS begins
    FROM placed GROUP BY inventor_id, kind, value, island
)
SELECT inventor_id, kind, row_number() OVER (PARTITION BY inventor_id, kind ORDER BY begins) AS stay,
    value, first_date, last_date, patent_count
FROM runs
