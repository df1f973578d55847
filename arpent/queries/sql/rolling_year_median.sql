WITH ${shared/loaded}
SELECT
    m.annee_mois, echelle_geo, code_geo, code_type_local,
    count(*) AS n_priced,
    avg(prix_m2) AS mean_prix_m2,
    median(prix_m2) AS median_prix_m2
FROM sales_by_level AS s
JOIN months AS m
    ON 12 * (m.source_year - s.source_year) + m.sale_month - s.sale_month BETWEEN 0 AND 11
WHERE echelle_geo <> 'section'
GROUP BY ALL
