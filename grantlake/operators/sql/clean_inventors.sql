SELECT inventor_id, name, country FROM inventors
