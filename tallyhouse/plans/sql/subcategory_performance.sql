WITH keyed AS (SELECT *, sub_category AS key FROM $cleaned_sales)
SELECT * RENAME (key AS sub_category)
FROM $group_performance
ORDER BY revenue DESC, sub_category NULLS FIRST
