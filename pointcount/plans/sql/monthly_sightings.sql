-- Detections and distinct species per year and month.
SELECT d.Year, d."Month", count(*) AS total_sightings, count(DISTINCT s.Scientific_Name) AS unique_species
FROM fact_rows f JOIN dim_date d ON f.Date_Key = d.Date_Key JOIN dim_species s ON f.AOU_Code = s.AOU_Code
GROUP BY d.Year, d."Month" ORDER BY d.Year, d."Month"
