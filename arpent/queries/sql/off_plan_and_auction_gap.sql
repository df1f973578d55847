WITH ${shared/loaded},
benchmarks AS (
    SELECT source_year, code_type_local, code_commune, median(prix_m2) AS benchmark
    FROM sales
    WHERE prix_m2 > 0 AND nature_mutation = 'Vente'
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT
    source_year, code_type_local, nature_mutation,
    count(*) AS n_priced,
    count(benchmark) AS n_compared,
    median(prix_m2 / benchmark) AS median_ratio
FROM sales LEFT JOIN benchmarks USING (source_year, code_type_local, code_commune)
WHERE prix_m2 > 0 AND nature_mutation <> 'Vente'
GROUP BY ALL
