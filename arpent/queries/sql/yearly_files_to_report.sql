WITH ${shared/records},
lines AS (SELECT *, row_number() OVER (ORDER BY source_year, line_no) AS line_id FROM accepted),
${shared/default_rules}, ${shared/pricing}, ${shared/report}
SELECT * FROM report
