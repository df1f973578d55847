positioned AS (
    SELECT * FROM sales
    WHERE longitude >= -180 AND longitude < 180 AND latitude BETWEEN -85 AND 85
        AND NOT (longitude = 0 AND latitude = 0)
)
