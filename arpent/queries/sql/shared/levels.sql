unnest(['departement', 'commune', 'section', 'nation']) AS echelle_geo,
unnest([code_departement, code_commune, code_section, 'all']) AS code_geo
