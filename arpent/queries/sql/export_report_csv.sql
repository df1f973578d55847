WITH ${shared/loaded}, ${shared/report}
SELECT
    1::BIGINT AS line_no,
    'code_geo,nb_ventes_appartement,nb_ventes_local,nb_ventes_maison,moy_prix_m2_appartement,'
    || 'moy_prix_m2_local,moy_prix_m2_maison,med_prix_m2_appartement,med_prix_m2_local,'
    || 'med_prix_m2_maison,echelle_geo,annee_mois' AS line_text
UNION ALL
SELECT
    1 + row_number() OVER (
        ORDER BY annee_mois,
            list_position(['departement', 'commune', 'section', 'nation'], echelle_geo),
            code_geo
    ),
    concat(
        if(
            regexp_matches(code_geo, '^$|[,"\r\n]'),
            '"' || replace(code_geo, '"', '""') || '"',
            code_geo
        ),
        ',', nb_ventes_appartement, ',', nb_ventes_local, ',', nb_ventes_maison,
        ',', moy_prix_m2_appartement, ',', moy_prix_m2_local, ',', moy_prix_m2_maison,
        ',', med_prix_m2_appartement, ',', med_prix_m2_local, ',', med_prix_m2_maison,
        ',', echelle_geo, ',', annee_mois
    )
FROM report
