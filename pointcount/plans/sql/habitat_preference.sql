-- Detections per habitat for the 12 most seen species, zero-filled.
WITH top AS (SELECT Common_Name, row_number() OVER (ORDER BY count(*) DESC, Common_Name) AS Species_Rank
             FROM clean_rows WHERE Common_Name IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, Common_Name LIMIT 12),
h AS (SELECT DISTINCT Habitat_Source FROM clean_rows WHERE Habitat_Source IS NOT NULL)
SELECT t.Common_Name, h.Habitat_Source,
       (SELECT count(*) FROM clean_rows c WHERE c.Common_Name = t.Common_Name AND c.Habitat_Source = h.Habitat_Source) AS Observations,
       t.Species_Rank
FROM top t, h
