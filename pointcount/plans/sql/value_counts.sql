-- Count and share of each habitat, method, interval and distance band.
WITH long AS (
    SELECT 'Habitat_Source' AS "Column", Habitat_Source AS "Value" FROM clean_rows
    UNION ALL SELECT 'ID_Method', ID_Method FROM clean_rows
    UNION ALL SELECT 'Interval_Length', Interval_Length FROM clean_rows
    UNION ALL SELECT 'Distance_Clean', Distance_Clean FROM clean_rows
), counts AS (
    SELECT "Column", "Value", count(*) AS "Count" FROM long WHERE "Value" IS NOT NULL GROUP BY ALL
)
SELECT "Column", "Value", "Count", 100.0 * "Count" / sum("Count") OVER (PARTITION BY "Column") AS "Percent"
FROM counts
