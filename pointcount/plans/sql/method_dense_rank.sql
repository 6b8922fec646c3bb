-- Detection methods dense-ranked per location type.
WITH c AS (SELECT p.Location_Type, f.ID_Method, count(*) AS cnt
           FROM fact_rows f JOIN dim_plot p ON f.Plot_Name = p.Plot_Name GROUP BY ALL)
SELECT *, dense_rank() OVER (PARTITION BY Location_Type ORDER BY cnt DESC) AS dense_rnk FROM c
