WITH keyed AS (SELECT *, customer_segment AS key FROM $cleaned_sales)
SELECT * RENAME (key AS customer_segment)
FROM $group_performance
ORDER BY revenue DESC, customer_segment
