-- At-risk and safe row counts as status rows.
WITH w AS (SELECT Admin_Unit_Code, Habitat_Source, count(*) FILTER (WHERE At_Risk) AS a,
                  count(*) FILTER (WHERE NOT At_Risk) AS s
           FROM clean_rows WHERE Admin_Unit_Code IS NOT NULL AND Habitat_Source IS NOT NULL GROUP BY ALL)
SELECT Admin_Unit_Code, Habitat_Source, 'At Risk' AS Status, a AS Observations FROM w
UNION ALL SELECT Admin_Unit_Code, Habitat_Source, 'Safe', s FROM w
