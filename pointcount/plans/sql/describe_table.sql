-- Column catalogue of the clean table.
WITH cols AS (
    SELECT column_name AS "Column", column_type AS t, row_number() OVER () AS "Position"
    FROM (DESCRIBE SELECT * EXCLUDE (row_id) FROM clean_rows)
)
SELECT CAST("Position" AS INTEGER) AS "Position", "Column",
       CASE t WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint'
              WHEN 'DOUBLE' THEN 'double' WHEN 'DATE' THEN 'date' WHEN 'BOOLEAN' THEN 'boolean' END AS "Type",
       t IN ('INTEGER', 'BIGINT', 'DOUBLE') AS Is_Numeric,
       (SELECT count(*) FROM clean_rows) AS "Rows", 43 AS "Columns"
FROM cols
