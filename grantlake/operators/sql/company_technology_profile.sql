, classed AS (SELECT DISTINCT patent_id, section_code FROM patent_cpc),
usual AS (
    SELECT section_code, count(*) / (SELECT count(DISTINCT patent_id) FROM classed) AS usual_share
    FROM classed GROUP BY section_code
),
owned AS (
    SELECT company_id, count(DISTINCT patent_id) AS n FROM patent_company JOIN classed USING (patent_id) GROUP BY company_id
),
held AS (
    SELECT company_id, section_code, count(*) AS patent_count
    FROM patent_company JOIN classed USING (patent_id) GROUP BY company_id, section_code
)
SELECT company_id, name AS company, section_code, patent_count, patent_count / n AS share,
    patent_count / n / usual_share AS specialisation,
    rank() OVER (PARTITION BY section_code ORDER BY patent_count DESC) AS section_rank
FROM held JOIN owned USING (company_id) JOIN usual USING (section_code) JOIN companies USING (company_id)
