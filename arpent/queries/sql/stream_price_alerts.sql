WITH benchmarks AS (
    WITH ${shared/loaded}
    SELECT code_departement, code_type_local, median(prix_m2) AS benchmark_prix_m2
    FROM sales
    WHERE source_year = 2022
    GROUP BY ALL
    HAVING count(*) >= 5 AND benchmark_prix_m2 > 0
),
incoming AS (WITH ${shared/feed} SELECT * FROM priced)
SELECT
    source_year, id_mutation, code_departement, code_type_local, prix_m2, benchmark_prix_m2,
    if(prix_m2 > benchmark_prix_m2, 'high', 'low') AS side
FROM incoming JOIN benchmarks USING (code_departement, code_type_local)
WHERE prix_m2 NOT BETWEEN benchmark_prix_m2 / 2 AND benchmark_prix_m2 * 2
