WITH ${shared/loaded}, ${shared/report}
SELECT
    annee_mois, echelle_geo, code_geo,
    count(*) AS n_lines,
    count(valeur_fonciere) AS n_with_price,
    count(DISTINCT id_mutation) AS n_transactions
FROM lines_by_level ANTI JOIN report USING (annee_mois, echelle_geo, code_geo)
GROUP BY ALL
