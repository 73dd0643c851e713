, keyed AS (
    SELECT 'patents' AS table_name, patent_id AS key_value FROM patents WHERE patent_id IS NOT NULL
    UNION ALL SELECT 'inventors', inventor_id FROM inventors WHERE inventor_id IS NOT NULL
    UNION ALL SELECT 'companies', company_id FROM companies WHERE company_id IS NOT NULL
    UNION ALL SELECT 'patent_inventor', patent_id || '|' || inventor_id FROM il
        WHERE patent_id IS NOT NULL AND inventor_id IS NOT NULL
    UNION ALL SELECT 'patent_company', patent_id || '|' || company_id FROM cl
        WHERE patent_id IS NOT NULL AND company_id IS NOT NULL
    UNION ALL SELECT 'cpc_sections', section_code FROM cpc_sections
    UNION ALL SELECT 'patent_cpc', patent_id || '|' || subclass FROM patent_cpc
        WHERE patent_id IS NOT NULL AND subclass IS NOT NULL
)
SELECT table_name, key_value, count(*) AS n FROM keyed GROUP BY table_name, key_value HAVING count(*) > 1
