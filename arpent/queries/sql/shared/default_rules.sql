rules AS (SELECT 2017 AS first_year, 2022 AS last_year, 2 AS min_lines)
