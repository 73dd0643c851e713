SELECT patent_id, company_id FROM cl
