WITH customers AS (
    SELECT
        customer_id, (max(max(order_date)) OVER () - max(order_date))::INTEGER AS recency_days,
        count(DISTINCT transaction_id) AS orders, sum(revenue) AS amount, count(*) OVER () AS everyone
    FROM $cleaned_sales
    GROUP BY customer_id
)
SELECT
    customer_id, recency_days, orders, amount::DOUBLE AS revenue,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // everyone)::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // everyone)::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY amount) - 1) // everyone)::INTEGER AS monetary_score
FROM customers
