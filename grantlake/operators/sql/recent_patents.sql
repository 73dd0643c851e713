SELECT patent_id, title, year, filing_date
FROM patents
ORDER BY year DESC NULLS LAST, patent_id
LIMIT 500
