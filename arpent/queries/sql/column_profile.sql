WITH cells AS (
    SELECT source_year, column_name, text, NULL::DOUBLE AS number
    FROM mutation_lines UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        id_mutation, date_mutation, code_departement, code_commune, id_parcelle, nature_mutation,
        type_local
    ))
    UNION ALL
    SELECT source_year, column_name, NULL, CASE WHEN NOT isnan(number) THEN number END
    FROM mutation_lines UNPIVOT INCLUDE NULLS (number FOR column_name IN (
        code_type_local, valeur_fonciere, surface_reelle_bati
    ))
),
counted AS (
    SELECT *, text IS NULL AND number IS NULL AS is_null, count(*) AS n FROM cells GROUP BY ALL
)
SELECT
    source_year, column_name,
    sum(n)::BIGINT AS n_lines,
    coalesce(max(n) FILTER (is_null), 0) AS n_null,
    count(*) FILTER (NOT is_null) AS n_distinct,
    coalesce(max(n) FILTER (NOT is_null), 0) AS top_count,
    min(number) AS min_value,
    max(number) AS max_value,
    max(length(text))::INT AS max_length
FROM counted
GROUP BY ALL
