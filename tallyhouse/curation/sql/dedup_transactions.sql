WITH raw AS (FROM raw_transactions)
SELECT * EXCLUDE (delivered, place)
FROM $numbered_lines
WHERE place = 1
