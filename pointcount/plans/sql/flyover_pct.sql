-- Percentage of fact detections that were flyovers.
SELECT CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE Flyover_Observed) / count(*) END AS flyover_pct
FROM fact_rows
