-- Clean detection rows, computed independently in DuckDB SQL: both habitat tables
-- aligned, every field parsed and standardised, temperature capped to the habitat
-- IQR fences and humidity filled with the habitat-and-unit median.
aligned AS (
    SELECT row_id, Admin_Unit_Code, Sub_Unit_Code, Site_Name, Plot_Name, Location_Type, Year, "Date",
           Start_Time, End_Time, Observer, Visit, Interval_Length, ID_Method, Distance, Flyover_Observed,
           Sex, Common_Name, Scientific_Name, AcceptedTSN, NPSTaxonCode AS TaxonCode, AOU_Code,
           PIF_Watchlist_Status, Regional_Stewardship_Status, Temperature, Humidity, Sky, Wind,
           Disturbance, CAST(NULL AS VARCHAR) AS Previously_Obs, Initial_Three_Min_Cnt,
           'Forest' AS Habitat_Source, Source_Sheet
    FROM forest_counts
    UNION ALL
    SELECT row_id, Admin_Unit_Code, Sub_Unit_Code, CAST(NULL AS VARCHAR) AS Site_Name, Plot_Name,
           Location_Type, Year, "Date", Start_Time, End_Time, Observer, Visit, Interval_Length, ID_Method,
           Distance, Flyover_Observed, Sex, Common_Name, Scientific_Name, AcceptedTSN, TaxonCode,
           AOU_Code, PIF_Watchlist_Status, Regional_Stewardship_Status, Temperature, Humidity, Sky,
           Wind, Disturbance, Previously_Obs, Initial_Three_Min_Cnt, 'Grassland' AS Habitat_Source,
           Source_Sheet
    FROM grassland_counts
),
parsed AS (
    SELECT row_id, Admin_Unit_Code, Sub_Unit_Code, Site_Name, Plot_Name, Location_Type,
        CASE WHEN regexp_full_match(trim(Year), '[+-]?[0-9]+(\.0*)?')
             THEN CAST(regexp_replace(trim(Year), '\.0*$', '') AS INTEGER) END AS Year,
        CASE WHEN regexp_full_match(trim("Date"), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
             THEN CAST(try_strptime(substr(trim("Date"), 1, 10), '%Y-%m-%d') AS DATE) END AS "Date",
        CASE WHEN regexp_full_match(trim(Start_Time), '([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
             THEN lpad(trim(Start_Time), 8, '0') END AS Start_Time,
        CASE WHEN regexp_full_match(trim(End_Time), '([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
             THEN lpad(trim(End_Time), 8, '0') END AS End_Time,
        Observer,
        CASE WHEN regexp_full_match(trim(Visit), '[+-]?[0-9]+(\.0*)?')
             THEN CAST(regexp_replace(trim(Visit), '\.0*$', '') AS INTEGER) END AS Visit,
        Interval_Length, ID_Method, Distance,
        CASE WHEN lower(trim(Flyover_Observed)) IN ('true', '1', '1.0') THEN TRUE
             WHEN lower(trim(Flyover_Observed)) IN ('false', '0', '0.0') THEN FALSE END AS Flyover_Observed,
        trim(coalesce(Sex, 'Undetermined')) AS Sex,
        Common_Name, Scientific_Name,
        CASE WHEN regexp_full_match(trim(AcceptedTSN), '[+-]?[0-9]+(\.0*)?')
             THEN CAST(regexp_replace(trim(AcceptedTSN), '\.0*$', '') AS BIGINT) END AS AcceptedTSN,
        CASE WHEN regexp_full_match(trim(TaxonCode), '[+-]?[0-9]+(\.0*)?')
             THEN CAST(regexp_replace(trim(TaxonCode), '\.0*$', '') AS BIGINT) END AS TaxonCode,
        AOU_Code,
        CASE WHEN lower(trim(PIF_Watchlist_Status)) IN ('true', '1', '1.0') THEN TRUE
             WHEN lower(trim(PIF_Watchlist_Status)) IN ('false', '0', '0.0') THEN FALSE END AS PIF_Watchlist_Status,
        CASE WHEN lower(trim(Regional_Stewardship_Status)) IN ('true', '1', '1.0') THEN TRUE
             WHEN lower(trim(Regional_Stewardship_Status)) IN ('false', '0', '0.0') THEN FALSE END AS Regional_Stewardship_Status,
        CASE WHEN regexp_full_match(trim(Temperature), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
             THEN CAST(trim(Temperature) AS DOUBLE) END AS t_raw,
        CASE WHEN regexp_full_match(trim(Humidity), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
             THEN CAST(trim(Humidity) AS DOUBLE) END AS h_raw,
        Sky, Wind, Disturbance,
        CASE WHEN lower(trim(Previously_Obs)) IN ('true', '1', '1.0') THEN TRUE
             WHEN lower(trim(Previously_Obs)) IN ('false', '0', '0.0') THEN FALSE END AS Previously_Obs,
        CASE WHEN lower(trim(Initial_Three_Min_Cnt)) IN ('true', '1', '1.0') THEN TRUE
             WHEN lower(trim(Initial_Three_Min_Cnt)) IN ('false', '0', '0.0') THEN FALSE END AS Initial_Three_Min_Cnt,
        Habitat_Source, Source_Sheet
    FROM aligned
),
quartiles AS (
    SELECT Habitat_Source, quantile_cont(t_raw, 0.25) AS Q1, quantile_cont(t_raw, 0.75) AS Q3
    FROM parsed GROUP BY Habitat_Source
),
fences AS (
    SELECT Habitat_Source, Q1, Q3,
           round_even((Q1 - 1.5 * (Q3 - Q1)) * 10, 0) / 10 AS Lower_Fence,
           round_even((Q3 + 1.5 * (Q3 - Q1)) * 10, 0) / 10 AS Upper_Fence
    FROM quartiles
),
medians AS (
    SELECT Habitat_Source, Admin_Unit_Code, median(h_raw) AS h_med
    FROM parsed WHERE Admin_Unit_Code IS NOT NULL GROUP BY Habitat_Source, Admin_Unit_Code
),
clean_rows AS (
    SELECT p.row_id, p.Admin_Unit_Code, p.Sub_Unit_Code, p.Site_Name, p.Plot_Name, p.Location_Type,
        p.Year, p."Date", p.Start_Time, p.End_Time, p.Observer, p.Visit, p.Interval_Length, p.ID_Method,
        p.Distance, p.Flyover_Observed, p.Sex, p.Common_Name, p.Scientific_Name, p.AcceptedTSN,
        p.TaxonCode, p.AOU_Code, p.PIF_Watchlist_Status, p.Regional_Stewardship_Status,
        CASE WHEN p.t_raw IS NOT NULL
             THEN round_even(least(greatest(p.t_raw, f.Lower_Fence), f.Upper_Fence) * 10, 0) / 10 END AS Temperature,
        round_even(coalesce(p.h_raw, m.h_med) * 10, 0) / 10 AS Humidity,
        p.Sky, p.Wind, p.Disturbance, p.Previously_Obs, p.Initial_Three_Min_Cnt, p.Habitat_Source,
        p.Source_Sheet,
        CAST(month(p."Date") AS INTEGER) AS "Month",
        strftime(p."Date", '%b') AS Month_Name,
        CASE WHEN month(p."Date") IN (3, 4, 5) THEN 'Spring'
             WHEN month(p."Date") IN (6, 7, 8) THEN 'Summer'
             WHEN month(p."Date") IN (9, 10, 11) THEN 'Autumn'
             WHEN month(p."Date") IN (12, 1, 2) THEN 'Winter' END AS Season,
        CAST(substr(p.Start_Time, 1, 2) AS INTEGER) AS Start_Hour,
        CASE trim(p.Sky) WHEN 'Clear or Few Clouds' THEN 'Clear' WHEN 'Partly Cloudy' THEN 'Partly Cloudy'
             WHEN 'Cloudy/Overcast' THEN 'Overcast' WHEN 'Mist/Drizzle' THEN 'Mist/Drizzle'
             WHEN 'Fog' THEN 'Fog' WHEN 'Rain' THEN 'Rain' ELSE 'Other' END AS Sky_Clean,
        trim(p.Distance) AS Distance_Clean,
        CASE trim(p.Distance) WHEN '<= 50 Meters' THEN 1 WHEN '50 - 100 Meters' THEN 2
             WHEN '> 100 Meters' THEN 3 END AS Distance_Rank,
        CASE WHEN p.Wind IS NULL OR trim(p.Wind) = '' THEN 'Unknown'
             WHEN contains(lower(p.Wind), 'calm') THEN 'Calm'
             WHEN contains(lower(p.Wind), '1-3') THEN 'Light Air'
             WHEN contains(lower(p.Wind), '4-7') THEN 'Light Breeze'
             WHEN contains(lower(p.Wind), '8-12') THEN 'Gentle Breeze'
             ELSE 'Strong' END AS Wind_Category,
        CASE WHEN p.Disturbance IS NULL OR trim(p.Disturbance) = '' THEN 'Unknown'
             WHEN contains(lower(p.Disturbance), 'no effect') THEN 'None'
             WHEN contains(lower(p.Disturbance), 'slight') THEN 'Slight'
             WHEN contains(lower(p.Disturbance), 'moderate') THEN 'Moderate'
             WHEN contains(lower(p.Disturbance), 'major') OR contains(lower(p.Disturbance), 'high') THEN 'High'
             ELSE 'Other' END AS Disturbance_Level,
        CASE p.Interval_Length WHEN '0-2.5 min' THEN 1.25 WHEN '2.5 - 5 min' THEN 3.75
             WHEN '5 - 7.5 min' THEN 6.25 WHEN '7.5 - 10 min' THEN 8.75 END::DOUBLE AS Interval_Mid_Min,
        coalesce(p.PIF_Watchlist_Status, FALSE) OR coalesce(p.Regional_Stewardship_Status, FALSE) AS At_Risk
    FROM parsed p
    LEFT JOIN fences f ON p.Habitat_Source = f.Habitat_Source
    LEFT JOIN medians m ON p.Habitat_Source = m.Habitat_Source AND p.Admin_Unit_Code = m.Admin_Unit_Code
)
