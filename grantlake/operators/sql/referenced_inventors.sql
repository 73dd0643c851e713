SELECT * FROM inventor_names WHERE inventor_id IN (SELECT inventor_id FROM il)
