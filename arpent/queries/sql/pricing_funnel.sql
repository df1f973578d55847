WITH ${shared/loaded}
SELECT
    source_year,
    CASE
        WHEN NOT line.has_sale_nature THEN 'other_nature'
        WHEN line.sale_month IS NULL THEN 'unreadable_month'
        WHEN id_mutation IS NULL THEN 'no_id'
        WHEN is_mixed THEN 'mixed'
        WHEN deeds.valeur_fonciere IS NULL THEN 'no_price'
        WHEN isfinite(prix_m2) IS NOT TRUE THEN 'no_surface'
        WHEN coalesce(deeds.code_type_local, 0) NOT IN (1, 2, 4) THEN 'other_type'
        WHEN NOT deeds.reportable THEN 'outside_period'
        ELSE 'reported'
    END AS outcome,
    count(*) AS n_lines,
    nullif(count(*) FILTER (line.line_id = deeds.line_id), 0) AS n_transactions
FROM prepared AS line LEFT JOIN deeds USING (source_year, id_mutation)
GROUP BY ALL
