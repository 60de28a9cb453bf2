WITH dated AS (
    SELECT *, min(order_date) OVER (PARTITION BY customer_id) AS first_date FROM $cleaned_sales
), placed AS (
    SELECT
        customer_id, revenue, left(first_date::VARCHAR, 7) AS cohort_month,
        date_diff('month', first_date, order_date)::INTEGER AS months_since,
        count(DISTINCT customer_id) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM dated
)
SELECT
    cohort_month, months_since, cohort_size, count(DISTINCT customer_id) AS active_customers,
    100 * active_customers / cohort_size AS retention_rate, sum(revenue)::DOUBLE AS revenue
FROM placed
GROUP BY cohort_month, months_since, cohort_size
