-- The default dashboard selection.
SELECT * FROM clean_rows WHERE Admin_Unit_Code IS NOT NULL AND Habitat_Source IS NOT NULL AND Year IS NOT NULL
