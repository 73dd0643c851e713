, weekly AS (
    SELECT cl.company_id, CAST(date_trunc('week', p.filing_date) AS DATE) AS week_start, count(*) AS patent_count
    FROM cl JOIN patents p ON p.patent_id = cl.patent_id
    GROUP BY ALL
),
compared AS (
    SELECT a.company_id, a.week_start, a.patent_count, coalesce(sum(b.patent_count), 0) / 8.0 AS usual
    FROM weekly a LEFT JOIN weekly b
        ON b.company_id = a.company_id AND b.week_start < a.week_start AND b.week_start >= a.week_start - 56
    GROUP BY ALL
)
SELECT company_id, week_start, patent_count, CAST(usual AS DOUBLE) AS usual
FROM compared
WHERE patent_count >= 3 AND patent_count >= 3 * usual
    AND week_start >= (SELECT CAST(date_trunc('week', min(filing_date)) AS DATE) + 56 FROM patents)
