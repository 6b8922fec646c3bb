-- Detections per wind class and habitat with wind order.
SELECT Wind_Category, Habitat_Source, count(*) AS Observations,
       CASE Wind_Category WHEN 'Calm' THEN 1 WHEN 'Light Air' THEN 2 WHEN 'Light Breeze' THEN 3
            WHEN 'Gentle Breeze' THEN 4 WHEN 'Strong' THEN 5 WHEN 'Unknown' THEN 6 END AS Wind_Order
FROM clean_rows WHERE Habitat_Source IS NOT NULL GROUP BY Wind_Category, Habitat_Source
