-- Detections per start hour, peak hour flagged.
WITH c AS (SELECT Start_Hour, count(*) AS Observations FROM clean_rows WHERE Start_Hour IS NOT NULL GROUP BY ALL)
SELECT Start_Hour, Observations, row_number() OVER (ORDER BY Observations DESC, Start_Hour) = 1 AS Is_Peak
FROM c
