-- Detections per calendar month, peak month flagged.
WITH c AS (SELECT "Month", Month_Name, count(*) AS Observations FROM clean_rows WHERE "Month" IS NOT NULL GROUP BY ALL)
SELECT "Month", Month_Name, Observations,
       row_number() OVER (ORDER BY Observations DESC, "Month") = 1 AS Is_Peak
FROM c
