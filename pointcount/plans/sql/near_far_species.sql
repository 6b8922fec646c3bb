-- Near versus farther detections per species.
SELECT Scientific_Name, count(*) FILTER (WHERE Distance_Rank = 1) AS Near,
       count(*) FILTER (WHERE Distance_Rank IN (2, 3)) AS Far,
       count(*) FILTER (WHERE Distance_Rank = 1) / count(*) FILTER (WHERE Distance_Rank IN (1, 2, 3)) AS Near_Share
FROM clean_rows WHERE Scientific_Name IS NOT NULL AND Distance_Rank IS NOT NULL GROUP BY Scientific_Name
