-- Mean position of the parks present in the detections.
SELECT avg(lat) AS lat, avg(lon) AS lon FROM parks WHERE Admin_Unit_Code IN (SELECT Admin_Unit_Code FROM clean_rows)
