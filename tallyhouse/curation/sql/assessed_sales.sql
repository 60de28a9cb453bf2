WITH raw AS (FROM raw_transactions), lines AS $numbered_lines
FROM $assessed_lines
