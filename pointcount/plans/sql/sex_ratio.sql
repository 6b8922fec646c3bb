-- Male and female counts per species and their ratio.
SELECT s.Scientific_Name, count(*) FILTER (WHERE f.Sex = 'Male') AS male_count,
       count(*) FILTER (WHERE f.Sex = 'Female') AS female_count,
       CASE WHEN count(*) FILTER (WHERE f.Sex = 'Female') > 0
            THEN CAST(count(*) FILTER (WHERE f.Sex = 'Male') AS DOUBLE) / count(*) FILTER (WHERE f.Sex = 'Female') END AS ratio
FROM fact_rows f JOIN dim_species s ON f.AOU_Code = s.AOU_Code
WHERE f.Sex IN ('Male', 'Female') GROUP BY s.Scientific_Name
