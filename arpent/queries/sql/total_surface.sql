WITH ${shared/loaded}
SELECT source_year, id_mutation, surface_totale_mutation FROM deeds WHERE NOT is_mixed
