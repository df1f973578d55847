WITH RECURSIVE ${shared/loaded},
mentions AS (
    SELECT DISTINCT deeds.line_id, line.id_parcelle AS parcel
    FROM deed_lines AS line JOIN deeds USING (source_year, id_mutation)
    WHERE length(line.id_parcelle) = 14
),
lowest (line_id, group_id) USING KEY (line_id) AS (
    SELECT line_id, line_id FROM deeds
    UNION ALL
    SELECT line_id, min(offered)
    FROM (
        SELECT parcel, min(group_id) AS offered
        FROM lowest JOIN mentions USING (line_id)
        GROUP BY parcel
    )
    JOIN mentions USING (parcel)
    JOIN recurring.lowest AS known USING (line_id)
    WHERE offered < known.group_id
    GROUP BY line_id
),
sizes AS (
    SELECT group_id, count(DISTINCT line_id) AS n_transactions, count(DISTINCT parcel) AS n_parcels
    FROM lowest LEFT JOIN mentions USING (line_id)
    GROUP BY ALL
)
SELECT source_year, id_mutation, group_id, n_transactions, n_parcels
FROM deeds JOIN lowest USING (line_id) JOIN sizes USING (group_id)
