WITH ${shared/loaded}
SELECT
    source_year, id_mutation, code_departement, code_type_local, prix_m2,
    quantile_cont(prix_m2, 0.25) OVER peers AS q1,
    quantile_cont(prix_m2, 0.75) OVER peers AS q3,
    count(*) OVER peers AS n_peers,
    CASE
        WHEN prix_m2 < q1 - 1.5 * (q3 - q1) THEN 'low'
        WHEN prix_m2 > q3 + 1.5 * (q3 - q1) THEN 'high'
    END AS side
FROM sales
WHERE code_departement IS NOT NULL
WINDOW peers AS (PARTITION BY source_year, code_departement, code_type_local)
QUALIFY n_peers >= 10 AND side IS NOT NULL
