WITH sales AS $cleaned_sales
SELECT year_month AS period, revenue, profit, orders
FROM $month_measures
ORDER BY period
