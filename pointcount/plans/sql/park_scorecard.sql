-- Per-park scorecard with map location.
WITH u AS (SELECT Admin_Unit_Code, count(Common_Name) AS Named_Observations, count(DISTINCT Scientific_Name) AS Species,
                  count(*) FILTER (WHERE At_Risk AND Common_Name IS NOT NULL) AS AtRisk_Observations,
                  avg(Temperature) AS Avg_Temperature, avg(Humidity) AS Avg_Humidity
           FROM clean_rows WHERE Admin_Unit_Code IS NOT NULL GROUP BY 1),
m AS (SELECT Admin_Unit_Code, Common_Name, row_number() OVER (PARTITION BY Admin_Unit_Code ORDER BY count(*) DESC, Common_Name) AS k
      FROM clean_rows WHERE Admin_Unit_Code IS NOT NULL AND Common_Name IS NOT NULL GROUP BY 1, 2)
SELECT u.Admin_Unit_Code, u.Named_Observations, u.Species, u.AtRisk_Observations,
       CASE WHEN u.Named_Observations > 0 THEN 100.0 * u.AtRisk_Observations / u.Named_Observations END AS AtRisk_Pct,
       u.Avg_Temperature, u.Avg_Humidity, m.Common_Name AS Top_Species,
       coalesce(p.Park_Name, u.Admin_Unit_Code) AS Park_Name, p.State, p.lat, p.lon
FROM u JOIN parks p ON p.Admin_Unit_Code = u.Admin_Unit_Code
LEFT JOIN m ON m.Admin_Unit_Code = u.Admin_Unit_Code AND m.k = 1
