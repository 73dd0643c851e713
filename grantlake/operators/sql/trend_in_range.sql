SELECT year, count(*) AS patent_count
FROM patents WHERE year IS NOT NULL AND year BETWEEN 2021 AND 2023
GROUP BY year ORDER BY year
