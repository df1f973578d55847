WITH ${shared/loaded}
SELECT
    period_label, echelle_geo, code_geo, code_type_local,
    count(*) AS n_priced,
    avg(prix_m2) AS mean_prix_m2,
    sum(valeur_fonciere) / nullif(sum(surface_totale_mutation), 0) AS pooled_prix_m2,
    quantile_cont(prix_m2, 0.25) AS q1_prix_m2,
    median(prix_m2) AS median_prix_m2,
    quantile_cont(prix_m2, 0.75) AS q3_prix_m2
FROM (
    SELECT *, unnest([quarter_label, source_year::VARCHAR, 'all']) AS period_label
    FROM sales_by_level
)
GROUP BY ALL
