-- From `lines` and `rules` to sale lines, transactions and their prices.
prepared AS (
    SELECT * REPLACE (
            CASE WHEN NOT isnan(valeur_fonciere) THEN valeur_fonciere END AS valeur_fonciere,
            CASE WHEN NOT isnan(surface_reelle_bati) THEN surface_reelle_bati END
                AS surface_reelle_bati
        ),
        left(id_parcelle, 10) AS code_section,
        TRY_CAST(regexp_extract(split_part(date_mutation, '-', 2), '^[0-9]{1,9}$') AS INT)
            AS sale_month,
        TRY_CAST(regexp_extract(date_mutation, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE)
            AS sale_date,
        coalesce(
            nature_mutation IN ('Vente', 'Vente en l''état futur d''achèvement', 'Adjudication'),
            false
        ) AS has_sale_nature,
        printf('%d-%02d', source_year, sale_month) AS annee_mois,
        printf('%d-Q%d', source_year, (sale_month + 2) // 3) AS quarter_label,
        coalesce(
            code_type_local IN (1, 2, 4)
            AND sale_month BETWEEN 1 AND 12
            AND source_year BETWEEN first_year AND last_year,
            false
        ) AS reportable
    FROM lines, rules
),
sale_lines AS (SELECT * FROM prepared WHERE has_sale_nature AND sale_month IS NOT NULL),
deed_lines AS (SELECT * FROM sale_lines WHERE id_mutation IS NOT NULL),
deed_totals AS (
    SELECT
        min(line_id) AS line_id,
        count(*) AS n_lines,
        count(*) FILTER (code_type_local IN (1, 2, 4)) AS n_premises,
        coalesce(sum(surface_reelle_bati), 0) AS surface_totale_mutation,
        count(DISTINCT code_type_local) FILTER (n_of_type >= min_lines) AS n_repeated_types
    FROM (
        SELECT *,
            count(*) OVER (PARTITION BY source_year, id_mutation, code_type_local) AS n_of_type
        FROM deed_lines
    )
    GROUP BY source_year, id_mutation
),
deeds AS (
    SELECT *,
        n_repeated_types >= 2 AS is_mixed,
        valeur_fonciere / nullif(surface_totale_mutation, 0) AS prix_m2
    FROM deed_lines JOIN deed_totals USING (line_id)
),
priced AS (SELECT * FROM deeds WHERE NOT is_mixed AND isfinite(prix_m2)),
sales AS (SELECT * FROM priced WHERE reportable),
sales_by_level AS (
    SELECT * FROM (SELECT *, ${shared/levels} FROM sales) WHERE code_geo IS NOT NULL
),
lines_by_level AS (
    SELECT * FROM (SELECT *, ${shared/levels} FROM sale_lines WHERE reportable)
    WHERE code_geo IS NOT NULL AND (type_local IS NOT NULL OR echelle_geo = 'nation')
),
years AS (SELECT unnest(range(first_year, last_year + 1))::INT AS source_year FROM rules),
months AS (
    SELECT source_year, sale_month, printf('%d-%02d', source_year, sale_month) AS annee_mois
    FROM years, range(1, 13) AS numbers(sale_month)
),
types AS (SELECT unnest([1, 2, 4]) AS code_type_local)
