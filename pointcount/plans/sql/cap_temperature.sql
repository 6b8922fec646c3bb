-- Temperature clipped to the habitat fences and rounded, every row kept.
SELECT row_id, Habitat_Source, Temperature FROM clean_rows
