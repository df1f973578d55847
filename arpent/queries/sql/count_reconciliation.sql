WITH ${shared/loaded}, ${shared/report},
fates AS (
    SELECT
        line.annee_mois, code_type_local,
        CASE
            WHEN type_local IS NULL THEN 'no_label'
            WHEN code_departement IS NULL THEN 'no_departement'
            WHEN valeur_fonciere IS NULL THEN 'no_price'
            WHEN code_geo IS NULL THEN 'area_dropped'
            ELSE 'counted'
        END AS fate
    FROM sale_lines AS line
    LEFT JOIN report
        ON echelle_geo = 'departement'
        AND code_geo = code_departement
        AND report.annee_mois = line.annee_mois
)
SELECT
    annee_mois, code_type_local,
    count(fate) AS n_nation,
    count(*) FILTER (fate = 'no_label') AS n_no_label,
    count(*) FILTER (fate = 'no_departement') AS n_no_departement,
    count(*) FILTER (fate = 'no_price') AS n_no_price,
    count(*) FILTER (fate = 'area_dropped') AS n_area_dropped,
    count(*) FILTER (fate = 'counted') AS n_departements
FROM (SELECT * FROM months, types) LEFT JOIN fates USING (annee_mois, code_type_local)
GROUP BY ALL
