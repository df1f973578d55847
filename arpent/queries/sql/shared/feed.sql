lines AS (SELECT DISTINCT ON (line_id) * FROM line_feed),
rules AS (SELECT 2023 AS first_year, 2023 AS last_year, 2 AS min_lines),
${shared/pricing}
