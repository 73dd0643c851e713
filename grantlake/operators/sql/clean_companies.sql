SELECT company_id, name FROM companies
