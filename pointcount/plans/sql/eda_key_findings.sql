-- One-row key findings of the exploratory analysis.
WITH pairs AS (SELECT Temperature AS x, Humidity AS y FROM clean_rows WHERE Temperature IS NOT NULL AND Humidity IS NOT NULL)
SELECT (SELECT count(*) FROM clean_rows) AS Observations,
       (SELECT count(DISTINCT Scientific_Name) FROM clean_rows) AS Species,
       (SELECT Admin_Unit_Code FROM clean_rows WHERE Admin_Unit_Code IS NOT NULL GROUP BY 1
        ORDER BY count(DISTINCT Scientific_Name) DESC, 1 LIMIT 1) AS Richest_Unit,
       (SELECT Habitat_Source FROM clean_rows WHERE Habitat_Source IS NOT NULL GROUP BY 1
        ORDER BY count(DISTINCT Scientific_Name) DESC, 1 LIMIT 1) AS Richest_Habitat,
       (SELECT Month_Name FROM clean_rows WHERE Month_Name IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS Peak_Month,
       (SELECT Start_Hour FROM clean_rows WHERE Start_Hour IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS Peak_Hour,
       (SELECT Common_Name FROM clean_rows WHERE Common_Name IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS Top_Species,
       (SELECT Wind_Category FROM clean_rows WHERE Wind_Category IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS Common_Wind,
       (SELECT Admin_Unit_Code FROM clean_rows WHERE Admin_Unit_Code IS NOT NULL GROUP BY 1
        ORDER BY count(DISTINCT Common_Name) FILTER (WHERE At_Risk) DESC, 1 LIMIT 1) AS Top_AtRisk_Unit,
       (SELECT Sky_Clean FROM clean_rows WHERE Sky_Clean IS NOT NULL GROUP BY 1
        ORDER BY count(DISTINCT Scientific_Name) DESC, 1 LIMIT 1) AS Richest_Sky,
       (SELECT round_even(covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) * 1000, 0) / 1000 FROM pairs) AS Temp_Humidity_r
