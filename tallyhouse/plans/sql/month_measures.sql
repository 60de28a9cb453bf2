-- Reads `sales`.
WITH keyed AS (SELECT *, struct_pack(year, month, year_month) AS key FROM sales)
SELECT key.*, * FROM $group_measures
