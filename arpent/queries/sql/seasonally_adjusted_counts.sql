WITH ${shared/loaded},
series AS (SELECT DISTINCT code_departement FROM sales WHERE code_departement IS NOT NULL),
monthly AS (
    SELECT annee_mois, code_departement, count(prix_m2) AS n_priced
    FROM (SELECT * FROM series, months) LEFT JOIN sales USING (annee_mois, code_departement)
    GROUP BY ALL
),
smoothed AS (
    SELECT *,
        (lag(n_priced, 6) OVER in_time + lead(n_priced, 6) OVER in_time) / 24
        + sum(n_priced) OVER (in_time ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING) / 12 AS trend
    FROM monthly
    WINDOW in_time AS (PARTITION BY code_departement ORDER BY annee_mois)
)
SELECT *,
    avg(n_priced / nullif(trend, 0)) OVER (PARTITION BY code_departement, right(annee_mois, 2))
        AS seasonal_factor,
    n_priced / nullif(seasonal_factor, 0) AS adjusted_count
FROM smoothed
