WITH ${shared/labels}
SELECT line_id, source_year, code_type_local, type_local, usual_label, dictionary_label
FROM mutation_lines LEFT JOIN type_labels USING (source_year, code_type_local)
