WITH ${shared/corrected}, ${shared/default_rules}, ${shared/pricing}
SELECT
    annee_mois, code_departement, code_type_local,
    count(*) AS n_lines,
    count(valeur_fonciere) AS n_with_price
FROM sale_lines
WHERE reportable AND code_departement IS NOT NULL
GROUP BY ALL
