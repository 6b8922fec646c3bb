-- Named detections and richness per disturbance level.
SELECT Disturbance_Level, count(Common_Name) AS Named_Observations, count(DISTINCT Scientific_Name) AS Species,
       CASE Disturbance_Level WHEN 'None' THEN 1 WHEN 'Slight' THEN 2 WHEN 'Moderate' THEN 3
            WHEN 'High' THEN 4 WHEN 'Other' THEN 5 WHEN 'Unknown' THEN 6 END AS Level_Order
FROM clean_rows GROUP BY Disturbance_Level
