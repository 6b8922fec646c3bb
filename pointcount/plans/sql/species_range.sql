-- Where the most seen species was recorded, per surveyed park.
WITH top AS (SELECT Common_Name FROM clean_rows WHERE Common_Name IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
f AS (SELECT c.Admin_Unit_Code, count(*) AS n, string_agg(DISTINCT c.Habitat_Source, ' + ' ORDER BY c.Habitat_Source) AS h
      FROM clean_rows c JOIN top USING (Common_Name) WHERE c.Admin_Unit_Code IS NOT NULL GROUP BY 1),
s AS (SELECT * FROM parks WHERE Admin_Unit_Code IN (SELECT Admin_Unit_Code FROM clean_rows))
SELECT s.Admin_Unit_Code, coalesce(f.n, 0) AS Named_Observations, f.h AS Habitats, coalesce(f.n, 0) > 0 AS Recorded, s.lat, s.lon
FROM s LEFT JOIN f USING (Admin_Unit_Code)
