WITH RECURSIVE ${shared/loaded},
passes AS (
    SELECT
        source_year, code_departement, code_type_local,
        count(*) AS n_priced, 0 AS n_rounds, list(ln(prix_m2)) AS kept
    FROM sales
    WHERE prix_m2 > 0 AND code_departement IS NOT NULL
    GROUP BY source_year, code_departement, code_type_local
    UNION ALL
    SELECT source_year, code_departement, code_type_local, n_priced, n_rounds + 1, left_over
    FROM (
        SELECT *, list_filter(kept, lambda x: abs(x - mean) <= 3 * deviation + 1e-12) AS left_over
        FROM (SELECT *, list_avg(kept) AS mean, list_stddev_pop(kept) AS deviation FROM passes)
    )
    WHERE len(left_over) < len(kept)
)
SELECT
    source_year, code_departement, code_type_local, n_priced,
    len(kept) AS n_kept,
    n_rounds,
    exp(list_avg(kept)) AS geometric_mean,
    exp(list_min(kept)) AS lowest_kept,
    exp(list_max(kept)) AS highest_kept
FROM passes
QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY source_year, code_departement, code_type_local)
