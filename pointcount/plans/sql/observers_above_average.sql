-- Observers with more detections than the mean observer.
WITH c AS (SELECT o.Observer_Name, count(*) AS total_obs FROM fact_rows f JOIN dim_observer o ON f.Observer_ID = o.Observer_ID GROUP BY 1)
SELECT Observer_Name, total_obs, CAST(trunc((SELECT avg(total_obs) FROM c)) AS BIGINT) AS avg_obs
FROM c WHERE total_obs > (SELECT avg(total_obs) FROM c)
