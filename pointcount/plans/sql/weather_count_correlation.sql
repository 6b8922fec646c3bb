-- Correlation matrix of temperature, humidity and detections per survey.
WITH surveys AS (
    SELECT avg(Temperature) AS Temperature, avg(Humidity) AS Humidity, CAST(count(*) AS DOUBLE) AS Observations
    FROM clean_rows
    WHERE Plot_Name IS NOT NULL AND "Date" IS NOT NULL AND Start_Time IS NOT NULL AND Observer IS NOT NULL
    GROUP BY Plot_Name, "Date", Start_Time, Observer
), vars AS (SELECT unnest(['Temperature', 'Humidity', 'Observations']) AS v),
pairs AS (
    SELECT a.v AS Var_X, b.v AS Var_Y,
           CASE a.v WHEN 'Temperature' THEN s.Temperature WHEN 'Humidity' THEN s.Humidity ELSE s.Observations END AS x,
           CASE b.v WHEN 'Temperature' THEN s.Temperature WHEN 'Humidity' THEN s.Humidity ELSE s.Observations END AS y
    FROM surveys s, vars a, vars b
)
SELECT Var_X, Var_Y, count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) >= 2
                 AND stddev_samp(x) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) > 0
                 AND stddev_samp(y) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) > 0
            THEN greatest(-1.0, least(1.0,
                 covar_samp(x, y) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL)
                 / (stddev_samp(x) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL)
                    * stddev_samp(y) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL)))) END AS r
FROM pairs GROUP BY Var_X, Var_Y
