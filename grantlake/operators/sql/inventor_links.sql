SELECT patent_id, inventor_id, location_id FROM il
