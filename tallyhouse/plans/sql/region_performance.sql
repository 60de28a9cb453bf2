WITH keyed AS (SELECT *, region AS key FROM $cleaned_sales)
SELECT * RENAME (key AS region)
FROM $group_performance
ORDER BY revenue DESC, region
