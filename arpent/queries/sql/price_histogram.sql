WITH ${shared/loaded},
bins AS (
    SELECT
        echelle_geo, code_geo, code_type_local,
        CASE WHEN prix_m2 < 0 THEN -1 WHEN prix_m2 >= 15000 THEN 30 ELSE floor(prix_m2 / 500)::INT
        END AS bin_no,
        count(*) AS n_priced
    FROM sales_by_level
    WHERE echelle_geo <> 'section'
    GROUP BY ALL
)
SELECT *,
    n_priced / sum(n_priced) OVER area AS bin_share,
    sum(n_priced) OVER (area ORDER BY bin_no) / sum(n_priced) OVER area AS cumulative_share
FROM bins
WINDOW area AS (PARTITION BY echelle_geo, code_geo, code_type_local)
