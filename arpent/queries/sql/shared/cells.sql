cells AS (
    SELECT
        line.annee_mois, echelle_geo, code_geo, line.code_type_local,
        count(*) AS n_lines,
        count(line.valeur_fonciere) AS n_with_price,
        count(prix_m2) AS n_priced,
        avg(prix_m2) AS mean_prix_m2,
        median(prix_m2) AS median_prix_m2
    FROM lines_by_level AS line LEFT JOIN sales USING (line_id)
    GROUP BY ALL
)
