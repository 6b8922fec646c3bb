-- Unit summaries placed on the map.
SELECT c.Admin_Unit_Code, c.Habitat_Source, count(c.Common_Name) AS Named_Observations,
       count(DISTINCT c.Scientific_Name) AS Species, p.lat, p.lon,
       coalesce(p.Park_Name, p.Admin_Unit_Name) AS Park_Name, coalesce(p.State, '') AS State
FROM clean_rows c JOIN parks p ON p.Admin_Unit_Code = c.Admin_Unit_Code
WHERE c.Habitat_Source IS NOT NULL AND p.lat IS NOT NULL AND p.lon IS NOT NULL
GROUP BY c.Admin_Unit_Code, c.Habitat_Source, p.lat, p.lon, p.Park_Name, p.Admin_Unit_Name, p.State
