WITH ${shared/loaded}
SELECT
    source_year, id_mutation,
    nullif(count(*) FILTER (line.code_type_local = 1), 0) AS n_maison,
    nullif(count(*) FILTER (line.code_type_local = 2), 0) AS n_appartement,
    nullif(count(*) FILTER (line.code_type_local = 3), 0) AS n_dependance,
    nullif(count(*) FILTER (line.code_type_local = 4), 0) AS n_local,
    (4 - count(DISTINCT line.code_type_local) FILTER (line.code_type_local BETWEEN 1 AND 4))::INT
        AS n_absent,
    n_repeated_types::INT AS n_repeated_types,
    is_mixed AS excluded
FROM deed_lines AS line JOIN deeds USING (source_year, id_mutation)
GROUP BY ALL
HAVING count(DISTINCT line.code_type_local) >= 2
