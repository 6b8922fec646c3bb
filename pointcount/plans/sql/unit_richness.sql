-- Richness per park unit and habitat, richest first.
WITH r AS (SELECT Admin_Unit_Code, Habitat_Source, count(DISTINCT Scientific_Name) AS Species
           FROM clean_rows WHERE Admin_Unit_Code IS NOT NULL AND Habitat_Source IS NOT NULL GROUP BY ALL)
SELECT *, row_number() OVER (ORDER BY Species DESC, Admin_Unit_Code, Habitat_Source) AS "Position" FROM r
