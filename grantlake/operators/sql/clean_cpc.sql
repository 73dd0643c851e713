SELECT patent_id, section_code, subclass FROM patent_cpc
