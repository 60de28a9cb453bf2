SELECT
    year_month, region, category, customer_segment, sales_channel, sum(revenue)::DOUBLE AS revenue,
    sum(profit)::DOUBLE AS profit, sum(quantity)::BIGINT AS units_sold, count(DISTINCT transaction_id) AS orders,
    count(DISTINCT customer_id) AS customers, avg(if(order_status = 'Returned', 100, 0)) AS return_rate
FROM $cleaned_sales
GROUP BY CUBE (year_month, region, category, customer_segment, sales_channel)
HAVING count(*) > 0
