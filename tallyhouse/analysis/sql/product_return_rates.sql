SELECT
    product_id, count(*) AS transactions, count(*) FILTER (order_status = 'Returned') AS returned,
    count(*) FILTER (order_status = 'Cancelled') AS cancelled, 100 * returned / transactions AS return_rate,
    sum(revenue)::DOUBLE AS gross_revenue, sum(if(order_status = 'Completed', revenue, 0))::DOUBLE AS net_revenue,
    sum(if(order_status = 'Completed', profit, 0))::DOUBLE AS net_profit
FROM $cleaned_sales
GROUP BY product_id
