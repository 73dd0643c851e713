SELECT p.year, c.section_code, i.country,
    count(DISTINCT p.patent_id) AS patents,
    count(DISTINCT i.inventor_id) AS inventors,
    count(DISTINCT pc.company_id) AS companies
FROM patents p
LEFT JOIN patent_cpc c ON c.patent_id = p.patent_id
LEFT JOIN patent_inventor pi ON pi.patent_id = p.patent_id
LEFT JOIN inventors i ON i.inventor_id = pi.inventor_id
LEFT JOIN patent_company pc ON pc.patent_id = p.patent_id
GROUP BY CUBE (p.year, c.section_code, i.country)
HAVING count(p.patent_id) > 0
    AND (grouping(p.year) = 1 OR p.year IS NOT NULL)
    AND (grouping(c.section_code) = 1 OR c.section_code IS NOT NULL)
    AND (grouping(i.country) = 1 OR i.country <> '')
