WITH ${shared/loaded}
SELECT
    source_year, code_departement,
    (row_number() OVER (market ORDER BY valeur_fonciere DESC, line_id))::INT AS rank_no,
    id_mutation, valeur_fonciere, n_lines,
    valeur_fonciere / sum(valeur_fonciere) OVER market AS value_share
FROM deeds
WHERE code_departement IS NOT NULL AND isfinite(valeur_fonciere) AND valeur_fonciere > 0
WINDOW market AS (PARTITION BY source_year, code_departement)
QUALIFY rank_no <= 10
