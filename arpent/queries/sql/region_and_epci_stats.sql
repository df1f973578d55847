WITH ${shared/loaded},
placed AS (
    SELECT
        sales.*,
        unnest(['region', 'epci']) AS echelle_geo,
        unnest([coalesce(code_region, 'unknown'), coalesce(code_epci, 'unknown')]) AS code_geo
    FROM sales
    LEFT JOIN departements USING (code_departement)
    LEFT JOIN communes USING (code_commune)
)
SELECT
    annee_mois, echelle_geo, code_geo, code_type_local,
    count(*) AS n_priced,
    count(DISTINCT code_commune) AS n_communes,
    avg(prix_m2) AS mean_prix_m2,
    median(prix_m2) AS median_prix_m2
FROM placed
GROUP BY ALL
