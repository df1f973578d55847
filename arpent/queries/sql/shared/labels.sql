label_counts AS (
    SELECT source_year, code_type_local, type_local, count(*) AS n
    FROM mutation_lines
    WHERE code_type_local IS NOT NULL AND type_local IS NOT NULL
    GROUP BY ALL
),
type_labels AS (
    SELECT
        source_year, code_type_local,
        first(type_local ORDER BY n DESC, type_local) AS usual_label,
        first(type_local ORDER BY n, type_local) AS dictionary_label,
        min(n) AS n_lines,
        count(*) AS n_labels
    FROM label_counts
    GROUP BY ALL
)
