SELECT
    region, category, count(*) AS row_count, sum(revenue)::DOUBLE AS revenue, sum(profit)::DOUBLE AS profit,
    min(order_date) AS min_date, max(order_date) AS max_date
FROM $cleaned_sales
GROUP BY ALL
