WITH ${shared/loaded},
medians AS (
    SELECT
        source_year, code_type_local, code_commune, communes.nom_commune, communes.code_departement,
        count(*) AS n_priced,
        round_even(median(prix_m2), 0)::BIGINT AS med_prix_m2
    FROM sales JOIN communes USING (code_commune)
    GROUP BY ALL
    HAVING count(*) >= 5
)
SELECT *,
    (rank() OVER (
        PARTITION BY source_year, code_type_local, code_departement ORDER BY med_prix_m2 DESC
    ))::INT AS rank_in_departement,
    (1 + 5 * (rank() OVER (market ORDER BY med_prix_m2) - 1) // count(*) OVER market)::INT
        AS map_class
FROM medians
WINDOW market AS (PARTITION BY source_year, code_type_local)
