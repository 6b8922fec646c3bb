-- Distinct species per habitat.
SELECT f.Habitat_Source, count(DISTINCT s.Scientific_Name) AS species_count
FROM fact_rows f JOIN dim_species s ON f.AOU_Code = s.AOU_Code GROUP BY f.Habitat_Source
