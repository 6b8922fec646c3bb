-- Species per conservation status class.
WITH t AS (SELECT DISTINCT Common_Name, coalesce(PIF_Watchlist_Status, FALSE) AS w,
                  coalesce(Regional_Stewardship_Status, FALSE) AS r
           FROM clean_rows WHERE Common_Name IS NOT NULL)
SELECT CASE WHEN w AND r THEN 'Both Watchlists' WHEN r THEN 'Regional Priority'
            WHEN w THEN 'PIF Watchlist' ELSE 'Not At-Risk' END AS Status, count(*) AS Species
FROM t GROUP BY 1
