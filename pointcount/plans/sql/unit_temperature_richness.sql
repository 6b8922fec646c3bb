-- Per park unit: mean temperature, richness, named detections.
SELECT Admin_Unit_Code, avg(Temperature) AS Avg_Temperature, count(DISTINCT Scientific_Name) AS Species,
       count(Common_Name) AS Named_Observations
FROM clean_rows WHERE Admin_Unit_Code IS NOT NULL GROUP BY Admin_Unit_Code
