-- Distinct species per plot location type.
SELECT p.Location_Type, count(DISTINCT s.Scientific_Name) AS Unique_Species
FROM fact_rows f JOIN dim_species s ON f.AOU_Code = s.AOU_Code JOIN dim_plot p ON f.Plot_Name = p.Plot_Name
GROUP BY p.Location_Type
