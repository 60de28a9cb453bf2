WITH days AS (
    SELECT customer_id, order_date, order_date - lag(order_date)
        OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM $cleaned_sales
    GROUP BY customer_id, order_date
)
SELECT
    customer_id, count(*) AS purchase_days, max(order_date) AS last_order_date, avg(gap) AS mean_gap_days,
    median(gap) AS median_gap_days, max(gap)::INTEGER AS longest_gap_days
FROM days
GROUP BY customer_id
HAVING count(*) > 1
