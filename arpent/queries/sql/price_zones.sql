WITH RECURSIVE ${shared/loaded},
houses AS (
    SELECT * FROM sales WHERE code_type_local = 1 AND prix_m2 > 0 AND code_commune IS NOT NULL
),
medians AS (
    SELECT code_commune, round_even(median(prix_m2), 0)::BIGINT AS price FROM houses GROUP BY ALL
),
joins AS (
    SELECT
        unnest([a.code_commune, b.code_commune]) AS src,
        unnest([b.code_commune, a.code_commune]) AS dst
    FROM commune_borders
    JOIN medians AS a USING (code_commune)
    JOIN medians AS b ON b.code_commune = code_voisine
    WHERE 10 * greatest(a.price, b.price) <= 11 * least(a.price, b.price)
),
reached AS (
    SELECT code_commune, code_commune AS other FROM medians
    UNION
    SELECT code_commune, dst FROM reached JOIN joins ON other = src
),
members AS (
    SELECT code_commune, min(other) AS zone_code, count(*) AS n_communes FROM reached GROUP BY ALL
),
zones AS (
    SELECT zone_code, median(prix_m2) AS zone_median
    FROM houses JOIN members USING (code_commune)
    GROUP BY ALL
)
SELECT code_commune, price AS med_prix_m2, zone_code, n_communes, zone_median
FROM medians JOIN members USING (code_commune) JOIN zones USING (zone_code)
