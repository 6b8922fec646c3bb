-- The ten unit-habitat-years with most species codes.
WITH v AS (SELECT Admin_Unit_Code, Habitat_Source, Year, count(*) AS Total_Observations,
                  count(DISTINCT AOU_Code) AS Unique_Species, count(DISTINCT AOU_Code) FILTER (WHERE At_Risk) AS AtRisk_Species,
                  avg(CAST(Temperature AS DOUBLE)) AS t
           FROM fact_rows GROUP BY ALL)
SELECT row_number() OVER (ORDER BY Unique_Species DESC, Admin_Unit_Code, Habitat_Source, Year) AS "Rank",
       Admin_Unit_Code, Habitat_Source, Year, Total_Observations, Unique_Species, AtRisk_Species,
       CAST(t AS DECIMAL(5,1)) AS Avg_Temp_C
FROM v ORDER BY Unique_Species DESC, Admin_Unit_Code, Habitat_Source, Year LIMIT 10
