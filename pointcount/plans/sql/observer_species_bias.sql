-- Observer-by-species shares against overall shares.
WITH c AS (SELECT trim(Observer) AS Observer, Common_Name, count(*) AS Observations FROM clean_rows
           WHERE Observer IS NOT NULL AND Common_Name IS NOT NULL GROUP BY ALL),
s AS (SELECT *, Observations / sum(Observations) OVER (PARTITION BY Observer) AS Observer_Share,
             sum(Observations) OVER (PARTITION BY Common_Name) / sum(Observations) OVER () AS Overall_Share FROM c)
SELECT *, Observer_Share / Overall_Share AS Lift FROM s
