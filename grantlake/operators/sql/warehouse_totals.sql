SELECT
    (SELECT count(*) FROM patents) AS patents,
    (SELECT count(*) FROM inventors) AS inventors,
    (SELECT count(*) FROM companies) AS companies,
    (SELECT count(*) FROM patent_inventor) AS links_pi,
    (SELECT count(*) FROM patent_company) AS links_pc,
    (SELECT count(*) FROM patent_cpc) AS cpc_links,
    (SELECT min(year) FROM patents) AS min_year,
    (SELECT max(year) FROM patents) AS max_year
