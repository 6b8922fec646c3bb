-- Parsed survey date with month, short month name and season.
SELECT row_id, "Date", "Month", Month_Name, Season FROM clean_rows
