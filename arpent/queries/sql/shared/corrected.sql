winners AS (
    SELECT DISTINCT ON (line_id) * FROM line_corrections
    WHERE change_kind IN ('upsert', 'delete')
    ORDER BY issued_at DESC, correction_id DESC
),
lines AS (
    SELECT
        line_id, source_year, id_mutation, date_mutation, code_departement, code_commune,
        id_parcelle, nature_mutation, code_type_local, type_local, valeur_fonciere,
        surface_reelle_bati, correction_id
    FROM (
        SELECT * FROM mutation_lines ANTI JOIN winners USING (line_id)
        UNION ALL BY NAME
        SELECT * FROM winners WHERE change_kind = 'upsert'
    )
)
