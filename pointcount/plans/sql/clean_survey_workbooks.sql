-- The clean detection table: every input row of both habitats, 43 clean columns.
SELECT * FROM clean_rows
