-- One-row quality report at the end of cleaning.
SELECT count(*) AS "Rows", 43 AS "Columns", min("Date") AS First_Date, max("Date") AS Last_Date,
       list_sort(list(DISTINCT Admin_Unit_Code) FILTER (WHERE Admin_Unit_Code IS NOT NULL)) AS Units,
       count(DISTINCT Common_Name) AS Species,
       count(DISTINCT Common_Name) FILTER (WHERE PIF_Watchlist_Status) AS Watchlist_Species,
       count(DISTINCT Common_Name) FILTER (WHERE At_Risk) AS AtRisk_Species,
       (SELECT Month_Name FROM clean_rows WHERE "Month" IS NOT NULL GROUP BY "Month", Month_Name
        ORDER BY count(*) DESC, "Month" LIMIT 1) AS Peak_Month,
       (SELECT Start_Hour FROM clean_rows WHERE Start_Hour IS NOT NULL GROUP BY Start_Hour
        ORDER BY count(*) DESC, Start_Hour LIMIT 1) AS Peak_Hour
FROM clean_rows
