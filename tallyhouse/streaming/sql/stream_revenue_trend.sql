SELECT
    year_month AS period, sum(revenue)::DOUBLE AS revenue, sum(profit)::DOUBLE AS profit,
    count(DISTINCT transaction_id) AS orders
FROM $merged_sales
GROUP BY year_month
