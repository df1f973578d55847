WITH RECURSIVE ${shared/loaded},
grid AS (
    SELECT
        code_commune, source_year, code_type_local,
        count(prix_m2) AS n_priced,
        median(prix_m2) AS price
    FROM (SELECT * FROM communes, years, types WHERE code_type_local < 4)
    LEFT JOIN sales USING (code_commune, source_year, code_type_local)
    GROUP BY ALL
),
neighbours AS (
    SELECT * FROM (
        SELECT code_commune, code_voisine FROM commune_borders
        UNION
        SELECT code_voisine, code_commune FROM commune_borders
    )
    WHERE code_voisine IN (SELECT code_commune FROM communes)
),
-- Each step carries all earlier rings along, and the walk ends when a step adds nothing.
steps AS (
    SELECT code_commune, source_year, code_type_local, 0 AS ring, price, 0 AS step
    FROM grid
    WHERE n_priced >= 3
    UNION ALL
    SELECT * FROM (
        SELECT
            code_commune, source_year, code_type_local,
            min(ring) AS ring,
            coalesce(max(price) FILTER (ring <= step), avg(price)) AS price,
            max(step) + 1 AS step
        FROM (
            SELECT * FROM steps
            UNION ALL
            SELECT code_voisine, source_year, code_type_local, ring + 1, price, step
            FROM steps JOIN neighbours USING (code_commune)
            WHERE ring = step
        )
        GROUP BY ALL
    )
    QUALIFY max(ring) OVER () = step
)
SELECT code_commune, source_year, code_type_local, n_priced, ring, filled.price AS estimated_prix_m2
FROM grid
LEFT JOIN (SELECT * FROM steps WHERE ring = step) AS filled
    USING (code_commune, source_year, code_type_local)
