WITH ${shared/loaded},
benchmarks AS (
    SELECT code_commune, code_type_local, annee_mois, median(prix_m2) AS benchmark_prix_m2
    FROM sales
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT
    source_year, id_mutation, s.annee_mois, prix_m2,
    b.annee_mois AS benchmark_month,
    benchmark_prix_m2,
    prix_m2 / nullif(benchmark_prix_m2, 0) AS price_ratio
FROM sales AS s
ASOF LEFT JOIN benchmarks AS b
    ON s.code_commune = b.code_commune
    AND s.code_type_local = b.code_type_local
    AND s.annee_mois > b.annee_mois
