${shared/cells},
figures AS (
    SELECT
        annee_mois, echelle_geo, code_geo, code_type_local AS code, n_priced,
        if(echelle_geo = 'nation', n_lines, n_with_price) AS nb,
        round_even(mean_prix_m2, 0)::BIGINT AS moy,
        round_even(median_prix_m2, 0)::BIGINT AS med
    FROM cells
    UNION ALL
    SELECT annee_mois, 'nation', 'all', code_type_local, 0, 0, NULL, NULL FROM months, types
),
report AS (
    SELECT
        code_geo,
        max(nb) FILTER (code = 2) AS nb_ventes_appartement,
        max(nb) FILTER (code = 4) AS nb_ventes_local,
        max(nb) FILTER (code = 1) AS nb_ventes_maison,
        max(moy) FILTER (code = 2) AS moy_prix_m2_appartement,
        max(moy) FILTER (code = 4) AS moy_prix_m2_local,
        max(moy) FILTER (code = 1) AS moy_prix_m2_maison,
        max(med) FILTER (code = 2) AS med_prix_m2_appartement,
        max(med) FILTER (code = 4) AS med_prix_m2_local,
        max(med) FILTER (code = 1) AS med_prix_m2_maison,
        echelle_geo,
        annee_mois
    FROM figures
    GROUP BY annee_mois, echelle_geo, code_geo
    HAVING sum(n_priced) > 0 OR echelle_geo = 'nation'
)
