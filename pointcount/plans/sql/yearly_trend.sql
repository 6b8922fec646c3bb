-- Named detections and richness per year and habitat.
SELECT Year, Habitat_Source, count(Common_Name) AS Named_Observations, count(DISTINCT Scientific_Name) AS Species
FROM clean_rows WHERE Year IS NOT NULL AND Habitat_Source IS NOT NULL GROUP BY ALL
