-- At-risk species per habitat with parks and flagging lists.
SELECT Common_Name, Scientific_Name, Habitat_Source, count(*) AS Named_Observations,
       count(DISTINCT Admin_Unit_Code) AS Units,
       bool_or(coalesce(PIF_Watchlist_Status, FALSE)) AS Any_Watchlist,
       bool_or(coalesce(Regional_Stewardship_Status, FALSE)) AS Any_Regional
FROM clean_rows
WHERE At_Risk AND Common_Name IS NOT NULL AND Scientific_Name IS NOT NULL AND Habitat_Source IS NOT NULL
GROUP BY ALL
