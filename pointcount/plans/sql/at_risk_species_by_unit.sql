-- Distinct at-risk species per park unit, most first.
WITH c AS (SELECT Admin_Unit_Code, count(DISTINCT Common_Name) AS AtRisk_Species FROM clean_rows
           WHERE At_Risk AND Admin_Unit_Code IS NOT NULL GROUP BY 1)
SELECT *, row_number() OVER (ORDER BY AtRisk_Species DESC, Admin_Unit_Code) AS "Position" FROM c
