WITH ${shared/feed}
SELECT
    annee_mois, code_commune, code_type_local,
    count(*) AS n_lines,
    count(valeur_fonciere) AS n_with_price,
    max(sent_at) AS last_sent_at
FROM sale_lines
WHERE sale_month BETWEEN 1 AND 12 AND code_type_local IN (1, 2, 4) AND code_commune IS NOT NULL
GROUP BY ALL
