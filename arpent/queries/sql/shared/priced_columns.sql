source_year, id_mutation, line_id, sale_month, sale_date, nature_mutation, code_departement,
code_commune, code_section, code_type_local, type_local, valeur_fonciere, surface_totale_mutation,
prix_m2
