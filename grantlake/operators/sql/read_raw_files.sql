-- Rows and columns of each raw table as read.
SELECT 'grants' AS table_name, count(*) AS row_count, CAST(7 AS INTEGER) AS column_count FROM grants
UNION ALL SELECT 'inventor_mentions', count(*), CAST(6 AS INTEGER) FROM inventor_mentions
UNION ALL SELECT 'inventor_names', count(*), CAST(4 AS INTEGER) FROM inventor_names
UNION ALL SELECT 'assignee_mentions', count(*), CAST(5 AS INTEGER) FROM assignee_mentions
UNION ALL SELECT 'assignee_names', count(*), CAST(5 AS INTEGER) FROM assignee_names
UNION ALL SELECT 'locations', count(*), CAST(6 AS INTEGER) FROM locations
UNION ALL SELECT 'cpc_current', count(*), CAST(7 AS INTEGER) FROM cpc_current
