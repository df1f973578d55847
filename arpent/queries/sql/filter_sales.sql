WITH ${shared/loaded}
SELECT ${shared/sale_line_columns} FROM sale_lines
