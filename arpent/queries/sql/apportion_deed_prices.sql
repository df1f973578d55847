WITH ${shared/loaded},
peers AS (SELECT * FROM sales WHERE prix_m2 > 0),
local_prices AS (
    SELECT source_year, code_type_local, code_departement, median(prix_m2) AS local_price
    FROM peers GROUP BY ALL HAVING count(*) >= 5
),
national_prices AS (
    SELECT source_year, code_type_local, median(prix_m2) AS national_price FROM peers GROUP BY ALL
),
deed_prices AS (
    SELECT source_year, id_mutation, valeur_fonciere AS price
    FROM deeds WHERE valeur_fonciere > 0 AND isfinite(valeur_fonciere)
),
weighed AS (
    SELECT *,
        coalesce(local_price, national_price) AS reference_prix_m2,
        surface_reelle_bati * if(
            bool_and(national_price IS NOT NULL) OVER (PARTITION BY source_year, id_mutation),
            coalesce(local_price, national_price),
            1
        ) AS weight
    FROM deed_lines
    JOIN deed_prices USING (source_year, id_mutation)
    LEFT JOIN local_prices USING (source_year, code_type_local, code_departement)
    LEFT JOIN national_prices USING (source_year, code_type_local)
    WHERE code_type_local IN (1, 2, 4) AND surface_reelle_bati > 0 AND isfinite(surface_reelle_bati)
)
SELECT
    line_id, source_year, id_mutation, code_type_local, reference_prix_m2,
    price * (weight / sum(weight) OVER (PARTITION BY source_year, id_mutation)) AS allocated_value,
    allocated_value / surface_reelle_bati AS allocated_prix_m2
FROM weighed
