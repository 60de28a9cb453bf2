WITH sales AS $cleaned_sales
SELECT * EXCLUDE (position)
FROM $latest_lines
ORDER BY position
