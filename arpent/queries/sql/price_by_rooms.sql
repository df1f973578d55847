WITH ${shared/loaded}
SELECT
    source_year, code_departement, code_type_local,
    CASE
        WHEN nombre_pieces_principales BETWEEN 1 AND 4 THEN nombre_pieces_principales::VARCHAR
        WHEN nombre_pieces_principales > 4 THEN '5+'
        ELSE 'unknown'
    END AS rooms_band,
    count(*) AS n_priced,
    median(valeur_fonciere) AS median_price,
    median(surface_totale_mutation) AS median_surface,
    median(prix_m2) AS median_prix_m2
FROM sales
WHERE code_type_local IN (1, 2) AND code_departement IS NOT NULL AND n_premises = 1
GROUP BY ALL
