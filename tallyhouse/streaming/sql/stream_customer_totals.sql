SELECT
    customer_id, count(*) AS orders, sum(revenue)::DOUBLE AS revenue, sum(profit)::DOUBLE AS profit,
    max(order_date) AS last_order_date, count(*) > 1 AS is_returning
FROM $newest_messages
GROUP BY customer_id
