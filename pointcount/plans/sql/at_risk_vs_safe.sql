-- At-risk rows, safe rows and at-risk species per park unit and habitat.
SELECT Admin_Unit_Code, Habitat_Source, count(*) FILTER (WHERE At_Risk) AS AtRisk_Rows,
       count(*) FILTER (WHERE NOT At_Risk) AS Safe_Rows,
       count(DISTINCT Common_Name) FILTER (WHERE At_Risk) AS AtRisk_Species
FROM clean_rows WHERE Admin_Unit_Code IS NOT NULL AND Habitat_Source IS NOT NULL GROUP BY ALL
