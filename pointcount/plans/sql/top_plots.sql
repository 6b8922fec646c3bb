-- The 15 plots with most species.
SELECT row_number() OVER (ORDER BY Species DESC, Plot_Name) AS "Rank", Plot_Name, Species
FROM (SELECT Plot_Name, count(DISTINCT Scientific_Name) AS Species FROM clean_rows WHERE Plot_Name IS NOT NULL GROUP BY 1)
ORDER BY Species DESC, Plot_Name LIMIT 15
