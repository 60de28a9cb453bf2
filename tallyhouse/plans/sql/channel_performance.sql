WITH keyed AS (SELECT *, sales_channel AS key FROM $cleaned_sales)
SELECT * RENAME (key AS sales_channel)
FROM $group_performance
ORDER BY revenue DESC, sales_channel
