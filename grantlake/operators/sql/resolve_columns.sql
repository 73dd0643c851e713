-- Column roles found in the raw tables by the name rules: first the exact
-- names, then the country column (disambig_country, else country), the
-- first column containing 'organization' and the first ending in
-- 'section' / 'subclass'.
, found AS (
    SELECT * FROM (VALUES
        ('grants', 'patent_id', 'patent_id'),
        ('grants', 'title', 'patent_title'),
        ('grants', 'date', 'patent_date'),
        ('grants', 'abstract', 'patent_abstract'),
        ('inventor_mentions', 'patent_id', 'patent_id'),
        ('inventor_mentions', 'inventor_id', 'inventor_id'),
        ('inventor_mentions', 'location_id', 'location_id'),
        ('inventor_names', 'inventor_id', 'inventor_id'),
        ('inventor_names', 'first', 'disambig_inventor_name_first'),
        ('inventor_names', 'last', 'disambig_inventor_name_last'),
        ('assignee_mentions', 'patent_id', 'patent_id'),
        ('assignee_mentions', 'assignee_id', 'assignee_id'),
        ('assignee_names', 'assignee_id', 'assignee_id'),
        ('assignee_names', 'name', 'disambig_assignee_organization'),
        ('locations', 'location_id', 'location_id'),
        ('locations', 'country', 'disambig_country'),
        ('cpc_current', 'patent_id', 'patent_id'),
        ('cpc_current', 'section', 'cpc_section'),
        ('cpc_current', 'subclass', 'cpc_subclass')
    ) AS t(table_name, role, source_column)
),
present AS (
    SELECT table_name, column_name FROM information_schema.columns
)
SELECT f.table_name, f.role, f.source_column
FROM found f JOIN present p ON p.table_name = f.table_name AND p.column_name = f.source_column
