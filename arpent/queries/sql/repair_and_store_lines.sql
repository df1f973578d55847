WITH ${shared/loaded},
deed_dates AS (
    SELECT source_year, id_mutation, min(date_mutation) AS deed_date
    FROM prepared WHERE sale_date IS NOT NULL
    GROUP BY ALL HAVING count(DISTINCT date_mutation) = 1
),
natures AS (
    SELECT unnest(['Vente', 'Vente en l''état futur d''achèvement', 'Adjudication']) AS nature
),
proposed AS (
    SELECT *,
        CASE WHEN regexp_full_match(date_mutation, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
            THEN strftime(try_strptime(date_mutation, '%d/%m/%Y'), '%Y-%m-%d') END AS turned,
        if(length(trim(code_commune, ' ')) = 4, '0', '') || trim(code_commune, ' ') AS padded
    FROM prepared
    LEFT JOIN deed_dates USING (source_year, id_mutation)
    LEFT JOIN natures
        ON lower(nature) = replace(lower(nfc_normalize(trim(nature_mutation, ' '))), '’', chr(39))
),
repaired AS (
    SELECT
        line.*,
        if(sale_month IS NULL, coalesce(turned, deed_date, date_mutation), date_mutation)
            AS new_date,
        coalesce(nature, nature_mutation) AS new_nature,
        coalesce(written.code_departement, mended.code_departement, line.code_departement)
            AS new_departement,
        coalesce(written.code_commune, mended.code_commune, line.code_commune) AS new_commune
    FROM proposed AS line
    LEFT JOIN communes AS written ON written.code_commune = line.code_commune
    LEFT JOIN communes AS mended ON mended.code_commune = padded
)
SELECT
    line_id, source_year, id_mutation,
    new_date AS date_mutation,
    new_nature AS nature_mutation,
    new_departement AS code_departement,
    new_commune AS code_commune,
    (new_date IS DISTINCT FROM repaired.date_mutation)::INT
        + (new_nature IS DISTINCT FROM repaired.nature_mutation)::INT
        + (new_departement IS DISTINCT FROM repaired.code_departement)::INT
        + (new_commune IS DISTINCT FROM repaired.code_commune)::INT AS n_repairs,
    nature IS NOT NULL
        AND NOT regexp_full_match(split_part(coalesce(new_date, ''), '-', 2), '[0-9]{1,9}')
        AS quarantined
FROM repaired
