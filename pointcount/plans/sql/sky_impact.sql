-- Named detections and richness per sky class.
SELECT Sky_Clean, count(Common_Name) AS Named_Observations, count(DISTINCT Scientific_Name) AS Species
FROM clean_rows GROUP BY Sky_Clean
