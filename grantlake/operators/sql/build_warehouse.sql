-- Row counts of the seven warehouse tables.
SELECT 'patents' AS table_name, count(*) AS row_count FROM patents
UNION ALL SELECT 'inventors', count(*) FROM inventors
UNION ALL SELECT 'companies', count(*) FROM companies
UNION ALL SELECT 'patent_inventor', count(*) FROM patent_inventor
UNION ALL SELECT 'patent_company', count(*) FROM patent_company
UNION ALL SELECT 'cpc_sections', count(*) FROM cpc_sections
UNION ALL SELECT 'patent_cpc', count(*) FROM patent_cpc
