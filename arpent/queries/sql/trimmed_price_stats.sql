WITH ${shared/loaded},
ranked AS (
    SELECT *,
        count(*) OVER cell AS n,
        row_number() OVER (cell ORDER BY prix_m2) BETWEEN n // 10 + 1 AND n - n // 10 AS is_kept
    FROM sales_by_level
    WHERE echelle_geo <> 'section'
    WINDOW cell AS (PARTITION BY annee_mois, echelle_geo, code_geo, code_type_local)
)
SELECT
    annee_mois, echelle_geo, code_geo, code_type_local,
    count(*) AS n_priced,
    count(*) FILTER (is_kept) AS n_kept,
    avg(prix_m2) AS mean_prix_m2,
    avg(prix_m2) FILTER (is_kept) AS trimmed_mean,
    min(prix_m2) FILTER (is_kept) AS lowest_kept,
    max(prix_m2) FILTER (is_kept) AS highest_kept
FROM ranked
GROUP BY ALL
