SELECT patent_id, title, abstract, year, trim(title || ' ' || abstract, (SELECT c FROM ws)) AS text
FROM patents
WHERE length(trim(title || ' ' || abstract)) > 4
