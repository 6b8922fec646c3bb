-- Flyover percentage per park unit and habitat.
SELECT Admin_Unit_Code, Habitat_Source, count(*) AS "Rows",
       count(*) FILTER (WHERE Flyover_Observed) AS Flyovers,
       round_even(100.0 * count(*) FILTER (WHERE Flyover_Observed) / count(*) * 10, 0) / 10 AS Flyover_Pct
FROM clean_rows WHERE Admin_Unit_Code IS NOT NULL AND Habitat_Source IS NOT NULL GROUP BY ALL
