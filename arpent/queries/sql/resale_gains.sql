WITH pairs AS (${repeat_sales})
SELECT
    year(sale_date)::INT AS sale_year,
    code_type_local,
    days_held // 365 AS years_held,
    count(*) AS n_resales,
    avg((price_ratio < 1)::INT) AS loss_share,
    quantile_cont(price_ratio, 0.25) - 1 AS q1_gain,
    median(price_ratio) - 1 AS median_gain,
    quantile_cont(price_ratio, 0.75) - 1 AS q3_gain
FROM pairs
GROUP BY ALL
