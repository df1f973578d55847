line_id, source_year, id_mutation, date_mutation, code_departement, code_commune, id_parcelle,
nature_mutation, code_type_local, type_local, valeur_fonciere, surface_reelle_bati, code_section,
sale_month
