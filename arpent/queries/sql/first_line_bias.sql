WITH ${shared/loaded},
single_types AS (
    SELECT source_year, id_mutation, min(code_type_local) AS only_type
    FROM deed_lines
    WHERE code_type_local IN (1, 2, 4)
    GROUP BY ALL
    HAVING count(DISTINCT code_type_local) = 1
)
SELECT
    source_year, code_departement,
    if(reportable, code_type_local, only_type) AS code_type_local,
    count(*) FILTER (reportable) AS n_reported,
    count(*) FILTER (NOT reportable) AS n_overlooked,
    median(prix_m2) FILTER (reportable) AS median_reported,
    median(prix_m2) FILTER (NOT reportable) AS median_overlooked,
    median(prix_m2) AS median_together
FROM priced
SEMI JOIN months USING (annee_mois)
LEFT JOIN single_types USING (source_year, id_mutation)
WHERE code_departement IS NOT NULL AND (reportable OR only_type IS NOT NULL)
GROUP BY ALL
