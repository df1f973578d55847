WITH ${shared/labels}
SELECT
    source_year, code_type_local,
    dictionary_label AS type_local,
    replace(replace(
        strip_accents(lower(split_part(dictionary_label, ' ', 1))), 'œ', 'oe'), 'æ', 'ae'
    ) AS slug,
    n_lines, n_labels
FROM type_labels
