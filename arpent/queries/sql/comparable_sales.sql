WITH ${shared/loaded}, ${shared/positioned},
homes AS (
    SELECT * FROM positioned
    WHERE code_type_local IN (1, 2) AND sale_date IS NOT NULL AND prix_m2 > 0
),
pairs AS (
    SELECT
        a.line_id,
        b.line_id AS comparable_line_id,
        b.sale_date,
        b.prix_m2 AS comparable_prix_m2,
        round(2 * 6371000 * asin(least(1, sqrt(
            sin(radians(b.latitude - a.latitude) / 2) ^ 2
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
                * sin(radians(b.longitude - a.longitude) / 2) ^ 2
        ))))::INT AS distance_m
    FROM homes AS a
    JOIN homes AS b
        ON a.code_type_local = b.code_type_local
        AND a.sale_date - b.sale_date BETWEEN 1 AND 365
        AND b.latitude BETWEEN a.latitude - 0.01 AND a.latitude + 0.01
)
SELECT
    line_id,
    (row_number() OVER (
        PARTITION BY line_id ORDER BY distance_m, sale_date DESC, comparable_line_id
    ))::INT AS rank_no,
    comparable_line_id, distance_m, comparable_prix_m2
FROM pairs
WHERE distance_m <= 1000
QUALIFY rank_no <= 5
