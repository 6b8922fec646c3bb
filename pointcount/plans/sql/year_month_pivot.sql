-- Year by month grid of detection counts, zero-filled.
SELECT Year,
       count(*) FILTER (WHERE "Month" = 1) AS Jan, count(*) FILTER (WHERE "Month" = 2) AS Feb,
       count(*) FILTER (WHERE "Month" = 3) AS Mar, count(*) FILTER (WHERE "Month" = 4) AS Apr,
       count(*) FILTER (WHERE "Month" = 5) AS May, count(*) FILTER (WHERE "Month" = 6) AS Jun,
       count(*) FILTER (WHERE "Month" = 7) AS Jul, count(*) FILTER (WHERE "Month" = 8) AS Aug,
       count(*) FILTER (WHERE "Month" = 9) AS Sep, count(*) FILTER (WHERE "Month" = 10) AS Oct,
       count(*) FILTER (WHERE "Month" = 11) AS Nov, count(*) FILTER (WHERE "Month" = 12) AS "Dec"
FROM clean_rows WHERE Year IS NOT NULL AND "Month" IS NOT NULL GROUP BY Year
