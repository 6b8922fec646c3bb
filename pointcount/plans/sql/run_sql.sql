-- The top-species preset of the SQL box over the default selection.
SELECT Common_Name, count(*) AS Observations FROM clean_rows
WHERE Admin_Unit_Code IS NOT NULL AND Habitat_Source IS NOT NULL AND Year IS NOT NULL
GROUP BY Common_Name ORDER BY Observations DESC, Common_Name LIMIT 10
