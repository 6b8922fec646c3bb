-- Selectable values of the dashboard filters.
WITH v AS (
    SELECT DISTINCT 'unit' AS Domain, Admin_Unit_Code AS "Value", NULL::BIGINT AS k FROM clean_rows WHERE Admin_Unit_Code IS NOT NULL
    UNION ALL SELECT DISTINCT 'habitat', Habitat_Source, NULL FROM clean_rows WHERE Habitat_Source IS NOT NULL
    UNION ALL SELECT DISTINCT 'year', CAST(Year AS VARCHAR), Year FROM clean_rows WHERE Year IS NOT NULL
    UNION ALL SELECT DISTINCT 'species', Common_Name, NULL FROM clean_rows WHERE Common_Name IS NOT NULL
)
SELECT Domain, "Value", row_number() OVER (PARTITION BY Domain ORDER BY k, "Value") AS "Position" FROM v
