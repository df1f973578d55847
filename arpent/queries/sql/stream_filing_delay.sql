WITH ${shared/feed},
sent AS (
    SELECT *, make_timestamp(epoch_us(sent_at))::DATE AS sent_on, sent_on - sale_date AS delay
    FROM prepared
    WHERE code_departement IS NOT NULL
)
SELECT
    sent_on - days_in::INT AS window_start, code_departement,
    count(*) AS n_lines,
    count(*) FILTER (delay > 30) AS n_overdue,
    avg(delay) AS mean_delay_days,
    max(delay)::INT AS max_delay_days
FROM sent, range(7) AS week(days_in)
GROUP BY ALL
