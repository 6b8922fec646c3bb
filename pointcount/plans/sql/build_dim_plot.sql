-- Plot dimension from the staged clean rows.
SELECT * FROM dim_plot
