-- The 25 most seen species with their at-risk mark.
SELECT row_number() OVER (ORDER BY Observations DESC, Common_Name) AS "Rank", Common_Name, Observations, Any_AtRisk
FROM (SELECT Common_Name, count(*) AS Observations, bool_or(At_Risk) AS Any_AtRisk FROM clean_rows
      WHERE Common_Name IS NOT NULL GROUP BY 1)
ORDER BY Observations DESC, Common_Name LIMIT 25
