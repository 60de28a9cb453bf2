WITH keyed AS (SELECT *, order_status AS key FROM $cleaned_sales)
SELECT
    key AS order_status, transactions, revenue, profit,
    (20000 * transactions + sum(transactions) OVER ()) // (2 * sum(transactions) OVER ()) / 100 AS percentage
FROM $group_measures
ORDER BY transactions DESC, order_status
