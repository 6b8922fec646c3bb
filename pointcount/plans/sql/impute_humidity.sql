-- Humidity filled from the habitat-and-unit median and rounded.
SELECT c.row_id, c.Habitat_Source, c.Admin_Unit_Code, c.Humidity,
       p.h_raw IS NULL AND c.Humidity IS NOT NULL AS Was_Filled
FROM clean_rows c JOIN parsed p ON c.row_id = p.row_id AND c.Habitat_Source = p.Habitat_Source
