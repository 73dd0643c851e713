SELECT raw_id AS patent_id, raw_date AS patent_date, raw_title AS patent_title,
    CASE WHEN filing_date IS NULL THEN 'bad_date'
         WHEN year(filing_date) NOT BETWEEN 2020 AND 2024 THEN 'out_of_window'
         ELSE 'blank_id' END AS reason
FROM g
WHERE filing_date IS NULL OR year(filing_date) NOT BETWEEN 2020 AND 2024 OR patent_id IS NULL OR patent_id = ''
UNION ALL
SELECT raw_id, raw_date, raw_title, 'duplicate' FROM g_ranked WHERE rn > 1
