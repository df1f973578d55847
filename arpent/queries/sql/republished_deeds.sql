WITH ${shared/loaded},
parcel_sets AS (
    SELECT source_year, id_mutation, list_sort(list(DISTINCT id_parcelle)) AS parcel_set
    FROM deed_lines
    WHERE id_parcelle IS NOT NULL
    GROUP BY ALL
)
SELECT
    source_year, id_mutation,
    first(source_year) OVER same_deed AS original_year,
    first(id_mutation) OVER same_deed AS original_id,
    sale_date, valeur_fonciere,
    len(parcel_set) AS n_parcels
FROM deeds JOIN parcel_sets USING (source_year, id_mutation)
WHERE sale_date IS NOT NULL AND valeur_fonciere IS NOT NULL
WINDOW same_deed AS (
    PARTITION BY sale_date, valeur_fonciere, parcel_set ORDER BY source_year, line_id
)
QUALIFY source_year > original_year
