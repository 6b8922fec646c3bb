-- Flyover percentage per species.
SELECT s.Scientific_Name, count(*) AS "Rows", count(*) FILTER (WHERE f.Flyover_Observed) AS Flyovers,
       100.0 * count(*) FILTER (WHERE f.Flyover_Observed) / count(*) AS Flyover_Pct
FROM fact_rows f JOIN dim_species s ON f.AOU_Code = s.AOU_Code GROUP BY 1
