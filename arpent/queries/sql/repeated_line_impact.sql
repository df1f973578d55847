WITH ${shared/loaded},
marked AS (
    SELECT *,
        coalesce(surface_reelle_bati > 0, false) AND 1 < row_number() OVER (
            PARTITION BY source_year, id_mutation, id_parcelle, lot1_numero, code_type_local,
                surface_reelle_bati, nombre_pieces_principales
        ) AS is_repeat
    FROM deed_lines
),
repeats AS (
    SELECT
        source_year, id_mutation,
        count(*) FILTER (is_repeat) AS n_repeats,
        sum(surface_reelle_bati) FILTER (NOT is_repeat) AS surface_without_repeats
    FROM marked
    GROUP BY ALL
)
SELECT
    source_year, id_mutation, n_repeats, surface_totale_mutation, surface_without_repeats, prix_m2,
    valeur_fonciere / nullif(surface_without_repeats, 0) AS prix_m2_without_repeats
FROM sales JOIN repeats USING (source_year, id_mutation)
WHERE n_repeats > 0
