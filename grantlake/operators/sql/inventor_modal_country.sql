SELECT inventor_id, country FROM modal
