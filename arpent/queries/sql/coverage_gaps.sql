WITH ${shared/loaded},
calendar AS (
    SELECT
        code_departement, annee_mois, is_covered,
        count(is_covered) OVER (PARTITION BY code_departement ORDER BY annee_mois) AS run
    FROM (SELECT * FROM departements, months)
    LEFT JOIN (SELECT DISTINCT code_departement, annee_mois, true AS is_covered FROM sale_lines)
        USING (code_departement, annee_mois)
)
SELECT
    code_departement,
    min(annee_mois) AS first_month,
    max(annee_mois) AS last_month,
    count(*)::INT AS n_months
FROM calendar
WHERE is_covered IS NULL
GROUP BY code_departement, run
