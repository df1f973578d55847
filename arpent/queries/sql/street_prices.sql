WITH ${shared/loaded}
SELECT
    code_commune,
    trim(regexp_replace(
        upper(strip_accents(split_part(adresse_nom_voie, ',', 1))), '[\t-\r\x85\pZ]+', ' ', 'g'
    ), ' ') AS street,
    code_type_local,
    count(*) AS n_priced,
    median(prix_m2) AS median_prix_m2,
    max(sale_date) AS last_sale_date
FROM sales
WHERE code_commune IS NOT NULL AND street <> ''
GROUP BY ALL
