WITH ${shared/labels}
SELECT
    line_id, source_year, code_type_local, type_local, usual_label, dictionary_label,
    CASE
        WHEN code_type_local IS NULL AND type_local IS NOT NULL THEN 'no_code'
        WHEN code_type_local IS NOT NULL AND type_local IS NULL THEN 'no_label'
        WHEN type_local <> usual_label THEN 'unusual_label'
    END AS problem
FROM mutation_lines LEFT JOIN type_labels USING (source_year, code_type_local)
WHERE problem IS NOT NULL
