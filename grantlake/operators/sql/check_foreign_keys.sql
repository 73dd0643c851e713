SELECT DISTINCT 'patent_inventor' AS table_name, 'patent_id' AS column_name, patent_id AS value FROM il
    WHERE patent_id IS NOT NULL AND patent_id NOT IN (SELECT patent_id FROM patents)
UNION ALL SELECT DISTINCT 'patent_inventor', 'inventor_id', inventor_id FROM il
    WHERE inventor_id IS NOT NULL AND inventor_id NOT IN (SELECT inventor_id FROM inventors)
UNION ALL SELECT DISTINCT 'patent_company', 'patent_id', patent_id FROM cl
    WHERE patent_id IS NOT NULL AND patent_id NOT IN (SELECT patent_id FROM patents)
UNION ALL SELECT DISTINCT 'patent_company', 'company_id', company_id FROM cl
    WHERE company_id IS NOT NULL AND company_id NOT IN (SELECT company_id FROM companies)
UNION ALL SELECT DISTINCT 'patent_cpc', 'patent_id', patent_id FROM patent_cpc
    WHERE patent_id IS NOT NULL AND patent_id NOT IN (SELECT patent_id FROM patents)
UNION ALL SELECT DISTINCT 'patent_cpc', 'section_code', section_code FROM patent_cpc
    WHERE section_code IS NOT NULL AND section_code NOT IN (SELECT section_code FROM cpc_sections)
