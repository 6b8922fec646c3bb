-- The 10 most recorded species codes among at-risk detections.
SELECT row_number() OVER (ORDER BY Observations DESC, AOU_Code) AS "Rank", AOU_Code, Observations
FROM (SELECT AOU_Code, count(*) AS Observations FROM clean_rows WHERE At_Risk AND AOU_Code IS NOT NULL GROUP BY 1)
ORDER BY Observations DESC, AOU_Code LIMIT 10
