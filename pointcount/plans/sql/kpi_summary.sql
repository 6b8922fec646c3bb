-- Headline figures of the clean detections.
SELECT count(*) AS Observations, min("Date") AS First_Date, max("Date") AS Last_Date,
       count(DISTINCT Common_Name) AS Common_Names, count(DISTINCT Scientific_Name) AS Scientific_Names,
       count(DISTINCT Admin_Unit_Code) AS Units, count(DISTINCT Observer) AS Observers,
       count(DISTINCT Plot_Name) AS Plots,
       count(DISTINCT Common_Name) FILTER (WHERE At_Risk) AS AtRisk_Species,
       count(DISTINCT Common_Name) FILTER (WHERE PIF_Watchlist_Status) AS Watchlist_Species
FROM clean_rows
