WITH checks AS (
    SELECT
        line_id, source_year,
        count(*) OVER (PARTITION BY source_year) AS lines_of_year,
        l.code_departement IS NULL OR l.code_commune IS NULL OR l.id_parcelle IS NULL
            AS missing_code,
        l.code_departement IS NOT NULL AND d.code_departement IS NULL AS unknown_departement,
        l.code_commune IS NOT NULL AND c.code_commune IS NULL AS unknown_commune,
        l.id_parcelle IS NOT NULL AND p.id_parcelle IS NULL AS unknown_parcel,
        l.code_departement <> c.code_departement AS wrong_departement,
        length(l.id_parcelle) <> 14 AS parcel_length,
        left(l.id_parcelle, 5) <> l.code_commune
            AND left(l.id_parcelle, 5) IS DISTINCT FROM ancien_code_commune AS parcel_elsewhere
    FROM mutation_lines AS l
    LEFT JOIN departements AS d ON d.code_departement = l.code_departement
    LEFT JOIN communes AS c ON c.code_commune = l.code_commune
    LEFT JOIN parcels AS p ON p.id_parcelle = l.id_parcelle
)
SELECT
    source_year, fault,
    count(*) AS n_lines,
    min(line_id) AS first_line_id,
    count(*) / max(lines_of_year) AS line_share
FROM checks UNPIVOT (applies FOR fault IN (
    COLUMNS(* EXCLUDE (line_id, source_year, lines_of_year))
))
WHERE applies
GROUP BY ALL
