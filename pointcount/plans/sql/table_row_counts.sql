-- Row counts of staging, dimensions and fact.
SELECT 'stg' AS "Table", count(*) AS "Rows" FROM stg
UNION ALL SELECT 'dim_admin_unit', count(*) FROM parks
UNION ALL SELECT 'dim_species', count(*) FROM dim_species
UNION ALL SELECT 'dim_plot', count(*) FROM dim_plot
UNION ALL SELECT 'dim_observer', count(*) FROM dim_observer
UNION ALL SELECT 'fact_observations', count(*) FROM fact_rows
