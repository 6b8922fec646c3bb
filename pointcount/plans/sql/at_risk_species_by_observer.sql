-- Distinct at-risk species per observer, most first.
WITH c AS (SELECT Observer, count(DISTINCT Common_Name) AS AtRisk_Species FROM clean_rows
           WHERE At_Risk AND Observer IS NOT NULL GROUP BY 1)
SELECT *, row_number() OVER (ORDER BY AtRisk_Species DESC, Observer) AS "Position" FROM c
