-- Fact rows lacking a species, plot or date dimension row.
SELECT 'species' AS "Check", count(*) AS Orphans FROM fact_rows f WHERE NOT EXISTS (SELECT 1 FROM dim_species d WHERE d.AOU_Code = f.AOU_Code)
UNION ALL SELECT 'plot', count(*) FROM fact_rows f WHERE NOT EXISTS (SELECT 1 FROM dim_plot d WHERE d.Plot_Name = f.Plot_Name)
UNION ALL SELECT 'date', count(*) FROM fact_rows f WHERE NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.Date_Key = f.Date_Key)
