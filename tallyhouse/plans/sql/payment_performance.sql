WITH keyed AS (SELECT *, payment_method AS key FROM $cleaned_sales)
SELECT * RENAME (key AS payment_method)
FROM $group_performance
ORDER BY revenue DESC, payment_method
