WITH ${shared/loaded},
sold AS (SELECT DISTINCT source_year, id_parcelle, true AS is_sold FROM sale_lines)
SELECT
    left(id_parcelle, 10) AS code_section, source_year,
    count(*) AS n_parcels,
    count(is_sold) AS n_sold,
    count(is_sold) / count(*) AS turnover,
    coalesce(sum(contenance), 0)::BIGINT AS area_total,
    coalesce(sum(contenance) FILTER (is_sold), 0)::BIGINT AS area_sold
FROM (SELECT * FROM parcels, years) LEFT JOIN sold USING (source_year, id_parcelle)
GROUP BY ALL
