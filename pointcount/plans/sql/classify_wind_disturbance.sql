-- Wind class and disturbance level per row.
SELECT row_id, Wind_Category, Disturbance_Level FROM clean_rows
