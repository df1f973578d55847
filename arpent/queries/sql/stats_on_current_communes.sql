WITH RECURSIVE ${shared/loaded},
successors AS (
    SELECT DISTINCT ON (ancien_code_commune)
        ancien_code_commune AS code, nouveau_code_commune AS successor
    FROM commune_mergers
    WHERE ancien_code_commune <> nouveau_code_commune
    ORDER BY date_effet DESC, nouveau_code_commune
),
walks AS (
    SELECT code AS code_commune, [code] AS visited, successor AS code FROM successors
    UNION ALL
    SELECT code_commune, list_append(visited, code), successor
    FROM walks JOIN successors USING (code)
    WHERE NOT list_contains(visited, code)
),
ends AS (
    SELECT DISTINCT ON (code_commune)
        code_commune, coalesce(list_min(visited[list_position(visited, code):]), code) AS code
    FROM walks
    ORDER BY len(visited) DESC
)
SELECT
    coalesce(code, code_commune) AS current_commune, source_year, code_type_local,
    count(*) AS n_priced,
    count(DISTINCT code_commune) AS n_codes,
    median(prix_m2) AS median_prix_m2
FROM sales LEFT JOIN ends USING (code_commune)
WHERE code_commune IS NOT NULL
GROUP BY ALL
