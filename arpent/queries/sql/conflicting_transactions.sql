WITH ${shared/loaded}
SELECT
    source_year, id_mutation,
    list_filter([
        if(count(DISTINCT [code_commune]) > 1, 'code_commune', NULL),
        if(count(DISTINCT [code_departement]) > 1, 'code_departement', NULL),
        if(count(DISTINCT [code_section]) > 1, 'code_section', NULL),
        if(count(DISTINCT [nature_mutation]) > 1, 'nature_mutation', NULL),
        if(count(DISTINCT [sale_month]) > 1, 'sale_month', NULL),
        if(count(DISTINCT [valeur_fonciere]) > 1, 'valeur_fonciere', NULL)
    ], lambda attribute: attribute IS NOT NULL) AS conflicts,
    count(*) AS n_lines,
    min(valeur_fonciere) AS min_price,
    max(valeur_fonciere) AS max_price
FROM deed_lines
GROUP BY source_year, id_mutation
HAVING len(conflicts) > 0
