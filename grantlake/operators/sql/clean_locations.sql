SELECT location_id, country FROM loc
