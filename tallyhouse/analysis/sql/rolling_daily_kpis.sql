WITH sales AS $cleaned_sales, days AS (SELECT DISTINCT region, order_date FROM sales)
SELECT
    days.region, days.order_date,
    sum(revenue) FILTER (sales.order_date = days.order_date)::DOUBLE AS revenue,
    sum(revenue) FILTER (sales.order_date > days.order_date - 7)::DOUBLE AS revenue_7d,
    sum(revenue)::DOUBLE AS revenue_28d,
    count(DISTINCT customer_id) AS customers_28d
FROM days JOIN sales ON sales.region = days.region AND sales.order_date BETWEEN days.order_date - 27 AND days.order_date
GROUP BY days.region, days.order_date
