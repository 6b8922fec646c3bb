-- Detections per distance band and season.
SELECT Distance, Season, count(*) AS observations,
       row_number() OVER (ORDER BY count(*) DESC, Distance NULLS FIRST, Season NULLS FIRST) AS "Position"
FROM fact_rows GROUP BY Distance, Season
