-- Temperature by humidity counts per habitat on a shared 25 by 25 grid.
WITH v AS (SELECT Habitat_Source, Temperature AS x, Humidity AS y FROM clean_rows
           WHERE Temperature IS NOT NULL AND Humidity IS NOT NULL),
r AS (SELECT min(x) AS x0, (max(x) - min(x)) / 25.0 AS wx, min(y) AS y0, (max(y) - min(y)) / 25.0 AS wy FROM v)
SELECT Habitat_Source,
       CASE WHEN wx = 0 THEN 1 ELSE least(CAST(floor((x - x0) / wx) AS INTEGER) + 1, 25) END AS X_Bin,
       CASE WHEN wy = 0 THEN 1 ELSE least(CAST(floor((y - y0) / wy) AS INTEGER) + 1, 25) END AS Y_Bin,
       count(*) AS "Count"
FROM v, r GROUP BY ALL
