WITH ${shared/loaded},
usable AS (
    SELECT * FROM sales
    WHERE prix_m2 > 0 AND code_departement IS NOT NULL AND code_commune IS NOT NULL
),
strata AS (
    SELECT
        code_departement, code_commune, code_type_local,
        median(prix_m2) AS base,
        count(*) AS weight,
        sum(count(*)) OVER (PARTITION BY code_departement) AS whole_weight
    FROM usable
    WHERE source_year = 2017
    GROUP BY code_departement, code_commune, code_type_local
),
quarterly AS (
    SELECT code_departement, code_commune, code_type_local, quarter_label, median(prix_m2) AS price
    FROM usable
    GROUP BY ALL
)
SELECT
    code_departement, quarter_label,
    count(*) AS n_strata,
    100 * sum(weight * price / base) / sum(weight) AS price_index,
    sum(weight) / max(whole_weight) AS weight_covered
FROM quarterly JOIN strata USING (code_departement, code_commune, code_type_local)
GROUP BY ALL
