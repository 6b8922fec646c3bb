-- Both habitat tables stacked with their aligned columns, values untouched.
SELECT row_id, Admin_Unit_Code, Sub_Unit_Code, Site_Name, Plot_Name, Location_Type, Year, Date,
       Start_Time, End_Time, Observer, Visit, Interval_Length, ID_Method, Distance,
       Flyover_Observed, Sex, Common_Name, Scientific_Name, AcceptedTSN, TaxonCode, AOU_Code,
       PIF_Watchlist_Status, Regional_Stewardship_Status, Temperature, Humidity, Sky, Wind,
       Disturbance, Previously_Obs, Initial_Three_Min_Cnt, Habitat_Source, Source_Sheet
FROM aligned
