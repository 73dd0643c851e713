SELECT 'inventors' AS table_name, 'name' AS column_name, CAST(count_if(name IS NULL OR name = '') AS BIGINT) AS n FROM inventors
UNION ALL SELECT 'companies', 'name', CAST(count_if(name IS NULL OR name = '') AS BIGINT) FROM companies
UNION ALL SELECT 'patent_inventor', 'patent_id', CAST(count_if(patent_id IS NULL OR patent_id = '') AS BIGINT) FROM il
UNION ALL SELECT 'patent_inventor', 'inventor_id', CAST(count_if(inventor_id IS NULL OR inventor_id = '') AS BIGINT) FROM il
UNION ALL SELECT 'patent_company', 'patent_id', CAST(count_if(patent_id IS NULL OR patent_id = '') AS BIGINT) FROM cl
UNION ALL SELECT 'patent_company', 'company_id', CAST(count_if(company_id IS NULL OR company_id = '') AS BIGINT) FROM cl
UNION ALL SELECT 'cpc_sections', 'description', CAST(count_if(description IS NULL OR description = '') AS BIGINT) FROM cpc_sections
UNION ALL SELECT 'patent_cpc', 'patent_id', CAST(count_if(patent_id IS NULL OR patent_id = '') AS BIGINT) FROM patent_cpc
UNION ALL SELECT 'patent_cpc', 'section_code', CAST(count_if(section_code IS NULL OR section_code = '') AS BIGINT) FROM patent_cpc
