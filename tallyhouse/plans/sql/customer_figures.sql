-- Reads `sales`.
WITH keyed AS (SELECT *, customer_id AS key FROM sales)
SELECT
    count(*) AS total_customers, coalesce(sum(revenue_cents) / (100 * count(*)), 0) AS average_revenue_per_customer,
    coalesce(avg(revenue / orders), 0) AS average_order_value,
    coalesce(avg(if(orders > 1, 100, 0)), 0) AS returning_customer_rate
FROM $group_measures
