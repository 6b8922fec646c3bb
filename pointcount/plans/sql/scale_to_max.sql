-- Park marker sizes scaled against the largest named count.
WITH u AS (SELECT c.Admin_Unit_Code, count(c.Common_Name) AS Named_Observations
           FROM clean_rows c JOIN parks p ON p.Admin_Unit_Code = c.Admin_Unit_Code GROUP BY 1)
SELECT Admin_Unit_Code, Named_Observations,
       CASE WHEN max(Named_Observations) OVER () > 0
            THEN Named_Observations / max(Named_Observations) OVER () * 55 + 14 END AS Size
FROM u
