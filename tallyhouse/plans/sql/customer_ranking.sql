-- Reads `sales`.
WITH keyed AS (SELECT *, struct_pack(customer_id, customer_name, customer_segment) AS key FROM sales)
SELECT
    row_number() OVER (ORDER BY revenue_cents DESC, key)::INTEGER AS rank, key.*, revenue, profit, orders,
    revenue_per_order AS average_order_value
FROM $group_measures
