WITH ${shared/loaded},
dictionary AS (
    SELECT source_year, code_type_local, slug AS national_slug
    FROM (${type_dictionary}) JOIN types USING (code_type_local)
),
named AS (
    SELECT *,
        if(echelle_geo = 'nation', national_slug, replace(replace(
            strip_accents(lower(split_part(type_local, ' ', 1))), 'œ', 'oe'), 'æ', 'ae'
        )) AS slug
    FROM lines_by_level LEFT JOIN dictionary USING (source_year, code_type_local)
),
contributions AS (
    SELECT
        named.annee_mois, echelle_geo, code_geo, slug, prix_m2,
        echelle_geo = 'nation' OR named.valeur_fonciere IS NOT NULL AS is_counted
    FROM named LEFT JOIN sales USING (line_id)
    WHERE slug IS NOT NULL
    UNION ALL
    SELECT annee_mois, 'nation', 'all', national_slug, NULL, false
    FROM months JOIN dictionary USING (source_year)
),
figures AS (
    SELECT
        annee_mois, echelle_geo, code_geo, slug,
        [count(*) FILTER (is_counted), round_even(avg(prix_m2), 0), round_even(median(prix_m2), 0)]
            AS measures
    FROM contributions
    GROUP BY annee_mois, echelle_geo, code_geo, slug
    QUALIFY echelle_geo = 'nation'
        OR sum(count(prix_m2)) OVER (PARTITION BY annee_mois, echelle_geo, code_geo) > 0
)
SELECT * FROM (
    SELECT
        annee_mois, echelle_geo, code_geo,
        unnest(['nb_ventes_', 'moy_prix_m2_', 'med_prix_m2_']) || slug AS column_name,
        unnest(measures)::BIGINT AS cell_value
    FROM figures
)
WHERE cell_value IS NOT NULL
