-- Park-unit dimension from the park seed.
SELECT Admin_Unit_Code, Admin_Unit_Name, Region, coalesce(Park_Name, Admin_Unit_Name) AS Park_Name, State, lat, lon
FROM parks
