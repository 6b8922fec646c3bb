-- Mean distance rank per wind class and 5-degree temperature band.
SELECT Wind_Category, CAST(floor(Temperature / 5) * 5 AS INTEGER) AS Temp_Band, count(*) AS Observations,
       avg(Distance_Rank) AS Avg_Distance_Rank
FROM clean_rows WHERE Distance_Rank IS NOT NULL AND Temperature IS NOT NULL GROUP BY ALL
