WITH ${shared/feed}
SELECT
    lines.*, code_section, sale_month,
    CASE WHEN NOT has_sale_nature THEN 'other' WHEN sale_month IS NULL THEN 'quarantine' ELSE 'sale'
    END AS route
FROM lines JOIN prepared USING (line_id)
