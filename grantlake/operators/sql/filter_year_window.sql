, parsed AS (
    SELECT *, CASE WHEN regexp_full_match(patent_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                   THEN CAST(try_strptime(patent_date, '%Y-%m-%d') AS DATE) END AS filing_date
    FROM grants
)
SELECT *, CAST(year(filing_date) AS INTEGER) AS year FROM parsed WHERE year(filing_date) BETWEEN 2020 AND 2024
