-- Per park unit and habitat: named detections, richness, at-risk species, weather.
SELECT Admin_Unit_Code, Habitat_Source, count(Common_Name) AS Named_Observations,
       count(DISTINCT Scientific_Name) AS Species,
       count(DISTINCT Common_Name) FILTER (WHERE At_Risk) AS AtRisk_Species,
       round_even(avg(Temperature) * 10, 0) / 10 AS Avg_Temperature,
       round_even(avg(Humidity) * 10, 0) / 10 AS Avg_Humidity
FROM clean_rows WHERE Admin_Unit_Code IS NOT NULL AND Habitat_Source IS NOT NULL GROUP BY ALL
