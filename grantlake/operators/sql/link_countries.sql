SELECT patent_id, inventor_id, country FROM lc
