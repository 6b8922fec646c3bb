-- Summary statistics of cleaned temperature per habitat.
SELECT Habitat_Source, count(*) AS n,
       round_even(avg(Temperature) * 10, 0) / 10 AS mean,
       round_even(stddev_samp(Temperature) * 10, 0) / 10 AS std,
       round_even(min(Temperature) * 10, 0) / 10 AS min,
       round_even(quantile_cont(Temperature, 0.25) * 10, 0) / 10 AS q25,
       round_even(quantile_cont(Temperature, 0.5) * 10, 0) / 10 AS median,
       round_even(quantile_cont(Temperature, 0.75) * 10, 0) / 10 AS q75,
       round_even(max(Temperature) * 10, 0) / 10 AS max
FROM clean_rows WHERE Temperature IS NOT NULL GROUP BY Habitat_Source
