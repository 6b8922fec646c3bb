-- Per park and habitat figures with offset map positions.
SELECT c.Admin_Unit_Code, c.Habitat_Source, count(c.Common_Name) AS Named_Observations,
       count(DISTINCT c.Scientific_Name) AS Species,
       count(*) FILTER (WHERE c.At_Risk AND c.Common_Name IS NOT NULL) AS AtRisk_Observations,
       p.lat + CASE WHEN c.Habitat_Source = 'Forest' THEN 0.018 ELSE -0.018 END AS Plot_lat, p.lon AS Plot_lon
FROM clean_rows c JOIN parks p ON p.Admin_Unit_Code = c.Admin_Unit_Code
WHERE c.Habitat_Source IS NOT NULL GROUP BY c.Admin_Unit_Code, c.Habitat_Source, p.lat, p.lon
