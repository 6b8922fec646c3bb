-- 30-bin equal-width temperature histogram per habitat.
WITH v AS (SELECT Habitat_Source, Temperature AS x FROM clean_rows WHERE Temperature IS NOT NULL),
r AS (SELECT Habitat_Source, min(x) AS a, max(x) AS b, (max(x) - min(x)) / 30.0 AS w FROM v GROUP BY ALL),
b AS (SELECT v.Habitat_Source, r.a, r.w,
             CASE WHEN r.w = 0 THEN 1 ELSE least(CAST(floor((v.x - r.a) / r.w) AS INTEGER) + 1, 30) END AS Bin
      FROM v JOIN r USING (Habitat_Source))
SELECT Habitat_Source, Bin, a + (Bin - 1) * w AS Lower, a + Bin * w AS Upper, count(*) AS "Count"
FROM b GROUP BY Habitat_Source, Bin, a, w
