WITH ${shared/loaded},
entries AS (
    SELECT
        line.id_parcelle, source_year, id_mutation, deeds.sale_date, deeds.valeur_fonciere,
        count(*) AS n_lines
    FROM deed_lines AS line JOIN deeds USING (source_year, id_mutation)
    WHERE line.id_parcelle IS NOT NULL
    GROUP BY ALL
)
SELECT
    id_parcelle,
    count(*) AS n_transactions,
    list(
        struct_pack(source_year, id_mutation, sale_date, valeur_fonciere, n_lines)
        ORDER BY sale_date NULLS LAST, source_year, id_mutation
    ) AS history
FROM entries
GROUP BY id_parcelle
