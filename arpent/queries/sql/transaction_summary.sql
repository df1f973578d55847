WITH ${shared/loaded},
spread AS (
    SELECT
        source_year, id_mutation,
        count(DISTINCT id_parcelle) AS n_parcels,
        count(DISTINCT code_commune) AS n_communes
    FROM deed_lines
    GROUP BY ALL
)
SELECT
    source_year, id_mutation, line_id, sale_month, sale_date, nature_mutation, code_departement,
    code_commune, code_type_local, valeur_fonciere, surface_totale_mutation, n_lines, n_parcels,
    n_communes, is_mixed
FROM deeds JOIN spread USING (source_year, id_mutation)
