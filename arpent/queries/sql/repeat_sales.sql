WITH ${shared/loaded},
daily AS (
    SELECT DISTINCT ON (id_parcelle, code_type_local, lot1_numero, surface_reelle_bati, sale_date) *
    FROM sales
    WHERE (code_type_local = 1 OR code_type_local = 2 AND lot1_numero IS NOT NULL)
        AND n_premises = 1 AND sale_date IS NOT NULL AND valeur_fonciere > 0
        AND id_parcelle IS NOT NULL AND surface_reelle_bati > 0
    ORDER BY line_id
)
SELECT
    line_id,
    lag(line_id) OVER home AS previous_line_id,
    id_parcelle, code_type_local, sale_date,
    lag(sale_date) OVER home AS previous_date,
    (sale_date - previous_date)::INT AS days_held,
    valeur_fonciere / lag(valeur_fonciere) OVER home AS price_ratio
FROM daily
WINDOW home AS (
    PARTITION BY id_parcelle, code_type_local, lot1_numero, surface_reelle_bati ORDER BY sale_date
)
QUALIFY previous_line_id IS NOT NULL
