WITH ${shared/loaded}
SELECT ${shared/sale_line_columns}
FROM sale_lines ANTI JOIN (SELECT * FROM deeds WHERE is_mixed) USING (source_year, id_mutation)
