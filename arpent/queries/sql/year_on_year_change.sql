WITH ${shared/loaded},
series AS (
    SELECT DISTINCT code_departement, code_type_local FROM sales WHERE code_departement IS NOT NULL
),
monthly AS (
    SELECT
        annee_mois, code_departement, code_type_local,
        count(prix_m2) AS n_priced,
        median(prix_m2) AS median_prix_m2
    FROM (SELECT * FROM series, months)
    LEFT JOIN sales USING (annee_mois, code_departement, code_type_local)
    GROUP BY ALL
)
SELECT
    annee_mois, code_departement, code_type_local,
    n_priced,
    lag(n_priced, 12) OVER in_time AS n_year_before,
    median_prix_m2,
    lag(median_prix_m2, 12) OVER in_time AS median_year_before,
    n_priced / nullif(n_year_before, 0) AS count_ratio,
    median_prix_m2 / nullif(median_year_before, 0) AS price_ratio
FROM monthly
WINDOW in_time AS (PARTITION BY code_departement, code_type_local ORDER BY annee_mois)
QUALIFY annee_mois >= '2018'
