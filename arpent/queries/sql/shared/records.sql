numbered AS (
    SELECT
        file_name,
        substr(file_name, 6, 4)::INT AS source_year,
        1 + row_number() OVER (PARTITION BY file_name ORDER BY record_id) AS line_no,
        regexp_replace(raw_text, '[\r\n]', ' ', 'g') AS raw_text,
        header_text,
        string_split(replace(header_text, '"', ''), ',') AS names
    FROM csv_records JOIN csv_files USING (file_name)
    WHERE regexp_full_match(file_name, 'full_20(1[7-9]|2[0-2])\.csv')
),
split AS (
    SELECT *, regexp_extract_all(',' || raw_text, ',("(?:[^"]|"")*"|[^",]*)', 1) AS fields
    FROM numbered
    WHERE trim(raw_text, ' ') <> ''
),
named AS (
    SELECT *,
        list_transform(
            list_resize(fields, len(names)),
            lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
        ) AS texts,
        map(names, list_transform(texts, lambda t: if(t IN (
            '', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
            'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
        ), NULL, t))) AS field
    FROM split
),
records AS (
    SELECT *,
        TRY_CAST(field['code_type_local'] AS DOUBLE) AS code,
        CASE
            WHEN raw_text = header_text THEN 'repeated_header'
            WHEN array_to_string(fields, ',') <> raw_text THEN 'bad_quotes'
            WHEN len(fields) > len(names) THEN 'too_many_fields'
            WHEN len(list_filter(
                [field['valeur_fonciere'], field['surface_reelle_bati'], field['code_type_local']],
                lambda t: NOT (
                    regexp_full_match(t, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                    AND isfinite(TRY_CAST(t AS DOUBLE))
                )
            )) > 0 THEN 'bad_number'
            WHEN code IS DISTINCT FROM TRY_CAST(code AS INT) THEN 'bad_type_code'
        END AS reason
    FROM named
),
accepted AS (
    SELECT
        source_year,
        line_no,
        field['id_mutation'] AS id_mutation,
        field['date_mutation'] AS date_mutation,
        field['code_departement'] AS code_departement,
        field['code_commune'] AS code_commune,
        field['id_parcelle'] AS id_parcelle,
        field['nature_mutation'] AS nature_mutation,
        TRY_CAST(code AS INT) AS code_type_local,
        field['type_local'] AS type_local,
        TRY_CAST(field['valeur_fonciere'] AS DOUBLE) AS valeur_fonciere,
        TRY_CAST(field['surface_reelle_bati'] AS DOUBLE) AS surface_reelle_bati
    FROM records
    WHERE reason IS NULL
)
