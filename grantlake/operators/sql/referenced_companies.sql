SELECT * FROM assignee_names WHERE assignee_id IN (SELECT company_id FROM cl)
