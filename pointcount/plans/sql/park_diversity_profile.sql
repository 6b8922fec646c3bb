-- Unit summary joined with the Shannon index, most diverse first.
WITH s AS (SELECT Admin_Unit_Code, Habitat_Source, count(Common_Name) AS Named_Observations,
                  count(DISTINCT Scientific_Name) AS Species,
                  count(DISTINCT Common_Name) FILTER (WHERE At_Risk) AS AtRisk_Species,
                  round_even(avg(Temperature) * 10, 0) / 10 AS Avg_Temperature,
                  round_even(avg(Humidity) * 10, 0) / 10 AS Avg_Humidity
           FROM clean_rows WHERE Admin_Unit_Code IS NOT NULL AND Habitat_Source IS NOT NULL GROUP BY ALL),
c AS (SELECT Admin_Unit_Code, Habitat_Source, Scientific_Name, count(*) AS n FROM clean_rows
      WHERE Admin_Unit_Code IS NOT NULL AND Habitat_Source IS NOT NULL AND Scientific_Name IS NOT NULL GROUP BY ALL),
p AS (SELECT *, n / sum(n) OVER (PARTITION BY Admin_Unit_Code, Habitat_Source) AS p FROM c),
h AS (SELECT Admin_Unit_Code, Habitat_Source, -sum(p * ln(p + 1e-12)) AS Shannon_H FROM p GROUP BY ALL)
SELECT s.*, h.Shannon_H,
       row_number() OVER (ORDER BY h.Shannon_H DESC NULLS LAST, s.Species DESC, s.Admin_Unit_Code, s.Habitat_Source) AS "Position"
FROM s LEFT JOIN h USING (Admin_Unit_Code, Habitat_Source)
