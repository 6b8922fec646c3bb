-- Delivered sheets without any detection row in their habitat's table.
SELECT s.Habitat_Source, s.source_file, s.Source_Sheet, s.sheet_id, s.file_modified_at, s.uploaded_by
FROM workbook_sheets s
WHERE NOT EXISTS (
    SELECT 1 FROM (
        SELECT 'Forest' AS Habitat_Source, source_file, Source_Sheet FROM forest_counts
        UNION ALL
        SELECT 'Grassland' AS Habitat_Source, source_file, Source_Sheet FROM grassland_counts
    ) d
    WHERE d.Habitat_Source = s.Habitat_Source AND d.source_file = s.source_file
      AND d.Source_Sheet = s.Source_Sheet)
