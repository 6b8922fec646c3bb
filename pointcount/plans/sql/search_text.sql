-- First rows whose wind note contains 'leaves in motion'.
SELECT row_id, Wind FROM clean_rows WHERE Wind ILIKE '%leaves in motion%' ORDER BY row_id LIMIT 3
