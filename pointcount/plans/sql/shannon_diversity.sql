-- Shannon index per park unit and habitat, most diverse first.
WITH c AS (SELECT Admin_Unit_Code, Habitat_Source, Scientific_Name, count(*) AS n FROM clean_rows
           WHERE Admin_Unit_Code IS NOT NULL AND Habitat_Source IS NOT NULL AND Scientific_Name IS NOT NULL GROUP BY ALL),
p AS (SELECT *, n / sum(n) OVER (PARTITION BY Admin_Unit_Code, Habitat_Source) AS p FROM c),
h AS (SELECT Admin_Unit_Code, Habitat_Source, -sum(p * ln(p + 1e-12)) AS Shannon_H, count(*) AS Species FROM p GROUP BY ALL)
SELECT *, row_number() OVER (ORDER BY Shannon_H DESC, Admin_Unit_Code, Habitat_Source) AS "Position" FROM h
