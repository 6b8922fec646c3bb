-- Parks at or above the 0.6 quantile of at-risk detections.
WITH u AS (SELECT c.Admin_Unit_Code, count(*) FILTER (WHERE At_Risk AND Common_Name IS NOT NULL) AS AtRisk_Observations
           FROM clean_rows c JOIN parks p ON p.Admin_Unit_Code = c.Admin_Unit_Code GROUP BY 1),
t AS (SELECT quantile_cont(AtRisk_Observations, 0.6) AS Threshold FROM u)
SELECT u.Admin_Unit_Code, u.AtRisk_Observations, t.Threshold, p.lat, p.lon
FROM u, t, parks p WHERE p.Admin_Unit_Code = u.Admin_Unit_Code AND u.AtRisk_Observations >= t.Threshold
