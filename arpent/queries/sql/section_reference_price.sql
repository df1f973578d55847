WITH ${shared/loaded},
sections AS (
    SELECT left(id_parcelle, 10) AS code_section, min(code_commune) AS code_commune
    FROM parcels
    GROUP BY ALL
),
choices AS (
    SELECT code_section, source_year, code_type_local, ${shared/levels}
    FROM sections LEFT JOIN communes USING (code_commune), years, types
),
medians AS (
    SELECT
        source_year, code_type_local, echelle_geo, code_geo,
        count(*) AS n,
        median(prix_m2) AS price
    FROM sales_by_level
    GROUP BY ALL
)
SELECT DISTINCT ON (code_section, source_year, code_type_local)
    code_section, source_year, code_type_local, echelle_geo,
    coalesce(n, 0) AS n_priced,
    price AS median_prix_m2
FROM choices LEFT JOIN medians USING (source_year, code_type_local, echelle_geo, code_geo)
WHERE n >= 5 OR echelle_geo = 'nation'
ORDER BY list_position(['section', 'commune', 'departement', 'nation'], echelle_geo)
