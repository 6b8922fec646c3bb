-- Fact rows enriched with all four dimensions.
SELECT f.Observation_ID, d.Date_Value, s.Common_Name, s.Scientific_Name, p.Location_Type, o.Observer_Name, f.Habitat_Source
FROM fact_rows f JOIN dim_date d ON f.Date_Key = d.Date_Key JOIN dim_species s ON f.AOU_Code = s.AOU_Code
JOIN dim_plot p ON f.Plot_Name = p.Plot_Name JOIN dim_observer o ON f.Observer_ID = o.Observer_ID
