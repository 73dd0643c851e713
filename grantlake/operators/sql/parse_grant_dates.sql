SELECT raw_id AS patent_id, raw_date AS patent_date, filing_date, CAST(year(filing_date) AS INTEGER) AS year FROM g
