WITH sales AS $cleaned_sales
SELECT year, month, year_month, revenue, orders, units_sold
FROM $month_measures
ORDER BY year, month
