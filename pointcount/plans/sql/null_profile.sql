-- Null count per clean column, only columns with nulls, most first.
WITH counts AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (row_id))) FROM clean_rows)
    ON COLUMNS(*) INTO NAME "Column" VALUE Nulls
)
SELECT "Column", Nulls, row_number() OVER (ORDER BY Nulls DESC, "Column") AS "Position"
FROM counts WHERE Nulls > 0
