-- Star schema in DuckDB SQL: staged text rows, the dimensions and the fact rows
-- (Loaded_At left out, since it is the time of a load).
stg AS (
    SELECT row_id,
        nullif(trim(Admin_Unit_Code), '') AS Admin_Unit_Code, nullif(trim(Sub_Unit_Code), '') AS Sub_Unit_Code,
        nullif(trim(Site_Name), '') AS Site_Name, nullif(trim(Plot_Name), '') AS Plot_Name,
        nullif(trim(Location_Type), '') AS Location_Type, CAST(Year AS VARCHAR) AS Year,
        strftime("Date", '%Y-%m-%d') AS "Date", Start_Time, End_Time, nullif(trim(Observer), '') AS Observer,
        CAST(Visit AS VARCHAR) AS Visit, nullif(trim(Interval_Length), '') AS Interval_Length,
        nullif(trim(ID_Method), '') AS ID_Method, nullif(trim(Distance), '') AS Distance,
        CASE WHEN Flyover_Observed THEN 'True' WHEN NOT Flyover_Observed THEN 'False' END AS Flyover_Observed,
        nullif(trim(Sex), '') AS Sex, nullif(trim(Common_Name), '') AS Common_Name,
        nullif(trim(Scientific_Name), '') AS Scientific_Name, CAST(AcceptedTSN AS VARCHAR) AS AcceptedTSN,
        CAST(TaxonCode AS VARCHAR) AS TaxonCode, nullif(trim(AOU_Code), '') AS AOU_Code,
        CASE WHEN PIF_Watchlist_Status THEN 'True' WHEN NOT PIF_Watchlist_Status THEN 'False' END AS PIF_Watchlist_Status,
        CASE WHEN Regional_Stewardship_Status THEN 'True' WHEN NOT Regional_Stewardship_Status THEN 'False' END AS Regional_Stewardship_Status,
        CAST(Temperature AS VARCHAR) AS Temperature, CAST(Humidity AS VARCHAR) AS Humidity,
        nullif(trim(Sky), '') AS Sky, nullif(trim(Wind), '') AS Wind, nullif(trim(Disturbance), '') AS Disturbance,
        CASE WHEN Previously_Obs THEN 'True' WHEN NOT Previously_Obs THEN 'False' END AS Previously_Obs,
        CASE WHEN Initial_Three_Min_Cnt THEN 'True' WHEN NOT Initial_Three_Min_Cnt THEN 'False' END AS Initial_Three_Min_Cnt,
        Habitat_Source, nullif(trim(Source_Sheet), '') AS Source_Sheet, CAST("Month" AS VARCHAR) AS "Month",
        Month_Name, Season, CAST(Start_Hour AS VARCHAR) AS Start_Hour, Sky_Clean,
        nullif(trim(Distance_Clean), '') AS Distance_Clean, CAST(Distance_Rank AS VARCHAR) AS Distance_Rank,
        Wind_Category, Disturbance_Level, CAST(Interval_Mid_Min AS VARCHAR) AS Interval_Mid_Min,
        CASE WHEN At_Risk THEN 'True' WHEN NOT At_Risk THEN 'False' END AS At_Risk
    FROM clean_rows
),
dim_date AS (
    SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS Date_Key, CAST(d AS DATE) AS Date_Value,
           CAST(year(d) AS SMALLINT) AS Year, CAST(month(d) AS SMALLINT) AS "Month",
           strftime(d, '%B') AS Month_Name, CAST(quarter(d) AS SMALLINT) AS "Quarter",
           CASE WHEN month(d) IN (3, 4, 5) THEN 'Spring' WHEN month(d) IN (6, 7, 8) THEN 'Summer'
                WHEN month(d) IN (9, 10, 11) THEN 'Autumn' ELSE 'Winter' END AS Season,
           strftime(d, '%A') AS Day_of_Week
    FROM range(DATE '2015-01-01', DATE '2030-12-31' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
),
dim_species AS (
    SELECT AOU_Code, Common_Name, Scientific_Name,
           CAST(regexp_replace(AcceptedTSN, '\.0*$', '') AS BIGINT) AS AcceptedTSN,
           CAST(regexp_replace(TaxonCode, '\.0*$', '') AS BIGINT) AS TaxonCode,
           coalesce(PIF_Watchlist_Status = 'True', FALSE) AS PIF_Watchlist_Status,
           coalesce(Regional_Stewardship_Status = 'True', FALSE) AS Regional_Stewardship_Status
    FROM (SELECT *, row_number() OVER (PARTITION BY AOU_Code ORDER BY row_id) AS k FROM stg
          WHERE AOU_Code IS NOT NULL AND Common_Name IS NOT NULL AND Scientific_Name IS NOT NULL)
    WHERE k = 1
),
dim_plot AS (
    SELECT Plot_Name, Site_Name, Admin_Unit_Code, Sub_Unit_Code, Location_Type
    FROM (SELECT *, row_number() OVER (PARTITION BY Plot_Name ORDER BY row_id) AS k FROM stg
          WHERE Plot_Name IS NOT NULL AND Location_Type IS NOT NULL)
    WHERE k = 1
),
dim_observer AS (
    SELECT CAST(row_number() OVER (ORDER BY Observer) AS INTEGER) AS Observer_ID, Observer AS Observer_Name
    FROM (SELECT DISTINCT Observer FROM stg WHERE Observer IS NOT NULL)
),
loading AS (
    SELECT * FROM stg
    WHERE Admin_Unit_Code IS NOT NULL AND Plot_Name IS NOT NULL AND AOU_Code IS NOT NULL
      AND Observer IS NOT NULL AND "Date" IS NOT NULL AND Habitat_Source IS NOT NULL AND Year IS NOT NULL
      AND regexp_full_match(substr("Date", 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(substr("Date", 1, 10), '%Y-%m-%d') IS NOT NULL
),
fact_rows AS (
    SELECT row_number() OVER (ORDER BY l.row_id) AS Observation_ID, l.row_id, l.Admin_Unit_Code, l.Plot_Name,
           CAST(strftime(try_strptime(substr(l."Date", 1, 10), '%Y-%m-%d'), '%Y%m%d') AS INTEGER) AS Date_Key,
           o.Observer_ID, l.AOU_Code, l.Habitat_Source, TRY_CAST(l.Year AS SMALLINT) AS Year,
           TRY_CAST(l.Visit AS SMALLINT) AS Visit, l.Interval_Length,
           TRY_CAST(l.Interval_Mid_Min AS DECIMAL(5,2)) AS Interval_Mid_Min, l.ID_Method, l.Start_Time, l.End_Time,
           TRY_CAST(l.Start_Hour AS SMALLINT) AS Start_Hour, l.Season, l.Distance,
           TRY_CAST(l.Distance_Rank AS SMALLINT) AS Distance_Rank,
           CASE l.Flyover_Observed WHEN 'True' THEN TRUE WHEN 'False' THEN FALSE END AS Flyover_Observed, l.Sex,
           CASE l.Previously_Obs WHEN 'True' THEN TRUE WHEN 'False' THEN FALSE END AS Previously_Obs,
           CASE l.Initial_Three_Min_Cnt WHEN 'True' THEN TRUE WHEN 'False' THEN FALSE END AS Initial_Three_Min_Cnt,
           TRY_CAST(l.Temperature AS DECIMAL(5,1)) AS Temperature, TRY_CAST(l.Humidity AS DECIMAL(5,1)) AS Humidity,
           l.Sky, l.Sky_Clean, l.Wind, l.Wind_Category, l.Disturbance, l.Disturbance_Level,
           coalesce(l.At_Risk = 'True', FALSE) AS At_Risk, l.Source_Sheet
    FROM loading l JOIN dim_observer o ON o.Observer_Name = l.Observer
)
