-- Habitat to unit richness hierarchy; parents sum their units.
WITH leaves AS (SELECT Admin_Unit_Code, Habitat_Source, count(DISTINCT Scientific_Name) AS Species
                FROM clean_rows WHERE Admin_Unit_Code IS NOT NULL AND Habitat_Source IS NOT NULL GROUP BY ALL)
SELECT 'unit' AS Level, Habitat_Source, Admin_Unit_Code, Species FROM leaves
UNION ALL SELECT 'habitat', Habitat_Source, NULL, sum(Species) FROM leaves GROUP BY Habitat_Source
UNION ALL SELECT 'all', NULL, NULL, sum(Species) FROM leaves
