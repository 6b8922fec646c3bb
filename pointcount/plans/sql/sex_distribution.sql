-- Detections by sex for the 10 most seen species among sexed records.
WITH k AS (SELECT * FROM clean_rows WHERE Sex IN ('Male', 'Female', 'Undetermined') AND Common_Name IS NOT NULL),
top AS (SELECT Common_Name FROM k GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10)
SELECT Common_Name, Sex, count(*) AS Observations FROM k WHERE Common_Name IN (SELECT Common_Name FROM top) GROUP BY 1, 2
