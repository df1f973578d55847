WITH RECURSIVE ${shared/loaded},
parents AS (
    SELECT DISTINCT id_parcelle AS child, ancien_id_parcelle AS parent
    FROM parcel_links
    WHERE id_parcelle <> ancien_id_parcelle
),
ancestry (parcel, ancestor, hops) USING KEY (parcel, ancestor) AS (
    SELECT child, parent, 1 FROM parents
    UNION ALL
    SELECT latest.parcel, parent, latest.hops + 1
    FROM ancestry AS latest
    JOIN parents ON child = latest.ancestor AND parent <> latest.parcel
    ANTI JOIN recurring.ancestry AS known
        ON known.parcel = latest.parcel AND known.ancestor = parent
)
SELECT
    parcel AS id_parcelle,
    count(DISTINCT ancestor) AS n_ancestors,
    count(DISTINCT ancestor) FILTER (ancestor NOT IN (SELECT child FROM parents)) AS n_roots,
    max(hops) AS generations,
    count(DISTINCT deeds.line_id) AS n_transactions,
    max(deeds.sale_date) AS last_sale_date
FROM ancestry
LEFT JOIN deed_lines AS line ON line.id_parcelle = ancestor
LEFT JOIN deeds USING (source_year, id_mutation)
GROUP BY parcel
