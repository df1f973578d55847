WITH ${shared/loaded},
stages AS (
    SELECT source_year, 'all_sales' AS stage FROM sale_lines
    UNION ALL
    SELECT source_year, 'without_mixed'
    FROM sale_lines ANTI JOIN (SELECT * FROM deeds WHERE is_mixed) USING (source_year, id_mutation)
    UNION ALL
    SELECT source_year, 'first_lines' FROM sale_lines GROUP BY source_year, id_mutation
)
SELECT source_year, stage, count(stages.stage) AS n_rows
FROM (SELECT *, unnest(['all_sales', 'without_mixed', 'first_lines']) AS stage FROM years)
LEFT JOIN stages USING (source_year, stage)
GROUP BY ALL
