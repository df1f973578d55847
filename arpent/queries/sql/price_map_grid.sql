WITH ${shared/loaded}, ${shared/positioned}
SELECT
    zoom,
    floor(2 ^ zoom * (longitude + 180) / 360)::INT AS tile_x,
    floor(2 ^ zoom * (1 - asinh(tan(radians(latitude))) / pi()) / 2)::INT AS tile_y,
    code_type_local,
    count(*) AS n_priced,
    median(prix_m2) AS median_prix_m2
FROM positioned, (VALUES (8), (11), (14)) AS zooms(zoom)
GROUP BY ALL
