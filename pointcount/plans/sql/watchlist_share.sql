-- Watchlisted versus not watchlisted detections.
WITH c AS (SELECT CASE WHEN PIF_Watchlist_Status THEN 'Watchlisted' ELSE 'Not Watchlisted' END AS Status,
                  count(*) AS "Rows" FROM clean_rows WHERE PIF_Watchlist_Status IS NOT NULL GROUP BY 1)
SELECT Status, "Rows", 100.0 * "Rows" / sum("Rows") OVER () AS "Percent" FROM c
