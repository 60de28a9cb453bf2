WITH keyed AS (SELECT *, category AS key FROM $cleaned_sales)
SELECT * RENAME (key AS category)
FROM $group_performance
ORDER BY revenue DESC, category
