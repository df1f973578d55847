WITH lines AS (SELECT * FROM mutation_lines),
rules AS (SELECT 2017 AS first_year, 2022 AS last_year, 1 AS min_lines),
${shared/pricing}, ${shared/report}
SELECT * FROM report
