-- The 20 most seen species.
SELECT row_number() OVER (ORDER BY Observations DESC, Common_Name) AS "Rank", Common_Name, Observations
FROM (SELECT Common_Name, count(*) AS Observations FROM clean_rows WHERE Common_Name IS NOT NULL GROUP BY 1)
ORDER BY Observations DESC, Common_Name LIMIT 20
