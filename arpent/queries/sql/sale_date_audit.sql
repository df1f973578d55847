WITH ${shared/loaded}
SELECT
    line_id, source_year, id_mutation, date_mutation,
    CASE
        WHEN date_mutation IS NULL THEN 'missing'
        WHEN sale_month IS NULL THEN 'unreadable_month'
        WHEN sale_month NOT BETWEEN 1 AND 12 THEN 'month_out_of_range'
        WHEN sale_date IS NULL THEN 'not_a_date'
        WHEN year(sale_date) <> source_year THEN 'other_year'
    END AS problem,
    problem IN ('missing', 'unreadable_month') AS stops_strict_run
FROM prepared
WHERE has_sale_nature AND problem IS NOT NULL
