-- Detections per season and habitat with season order.
SELECT Season, Habitat_Source, count(*) AS Observations,
       CASE Season WHEN 'Spring' THEN 1 WHEN 'Summer' THEN 2 WHEN 'Autumn' THEN 3 WHEN 'Winter' THEN 4 END AS Season_Order
FROM clean_rows WHERE Season IS NOT NULL AND Habitat_Source IS NOT NULL GROUP BY Season, Habitat_Source
