WITH deeds AS (
    SELECT DISTINCT ON (source_year, id_mutation) *
    FROM mutation_lines
    WHERE id_mutation IS NOT NULL
    ORDER BY line_id
),
totals AS (
    SELECT
        source_year, code_departement, nature_mutation,
        count(*) AS n_deeds,
        count(*) FILTER (isfinite(valeur_fonciere)) AS n_with_price,
        coalesce(sum(valeur_fonciere) FILTER (isfinite(valeur_fonciere)), 0) AS total_value
    FROM deeds
    GROUP BY ALL
)
SELECT *, total_value / nullif(sum(total_value) OVER (PARTITION BY source_year), 0) AS value_share
FROM totals
