WITH ${shared/loaded},
land_lines AS (
    SELECT * FROM prepared
    WHERE (has_sale_nature OR nature_mutation = 'Vente terrain à bâtir')
        AND sale_month IS NOT NULL AND id_mutation IS NOT NULL
    QUALIFY count(code_type_local) OVER (PARTITION BY source_year, id_mutation) = 0
),
first_lines AS (SELECT DISTINCT ON (source_year, id_mutation) * FROM land_lines ORDER BY line_id),
plots AS (
    SELECT DISTINCT source_year, id_mutation, id_parcelle, code_nature_culture, surface_terrain
    FROM land_lines
    WHERE isfinite(surface_terrain) AND surface_terrain > 0
),
land AS (
    SELECT
        source_year, id_mutation,
        sum(surface_terrain) AS area,
        if(
            count(DISTINCT [code_nature_culture]) > 1,
            'mixed',
            coalesce(min(code_nature_culture), 'unknown')
        ) AS land_use
    FROM plots
    GROUP BY ALL
)
SELECT
    source_year, code_departement, land_use,
    count(*) AS n_transactions,
    sum(area) AS total_area,
    median(valeur_fonciere / area) AS median_prix_m2
FROM first_lines JOIN land USING (source_year, id_mutation)
WHERE code_departement IS NOT NULL AND isfinite(valeur_fonciere) AND valeur_fonciere > 0
GROUP BY ALL
