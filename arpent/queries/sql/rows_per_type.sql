WITH ${shared/loaded}
SELECT source_year, id_mutation, code_type_local, count(*) AS n_lines
FROM deed_lines
WHERE code_type_local IS NOT NULL
GROUP BY ALL
