-- Reads `sales`.
WITH keyed AS (SELECT *, 0 AS key FROM sales)
SELECT
    coalesce(max(revenue), 0) AS total_revenue, coalesce(max(profit), 0) AS total_profit,
    coalesce(max(orders), 0) AS total_orders, coalesce(max(revenue_per_line), 0) AS average_order_value,
    coalesce(max(customers), 0) AS total_customers, coalesce(max(units_sold), 0) AS units_sold,
    coalesce(max(margin), 0) AS profit_margin, coalesce(max(return_rate), 0) AS return_rate
FROM $group_measures
