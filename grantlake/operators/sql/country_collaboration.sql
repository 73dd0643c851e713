, located AS (
    SELECT DISTINCT patent_id, country FROM patent_inventor JOIN inventors USING (inventor_id) WHERE country <> ''
)
SELECT a.country AS country_a, b.country AS country_b, count(*) AS patent_count
FROM located a JOIN located b ON b.patent_id = a.patent_id AND a.country < b.country
GROUP BY a.country, b.country
