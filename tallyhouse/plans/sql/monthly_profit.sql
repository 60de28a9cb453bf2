WITH sales AS $cleaned_sales
SELECT year, month, year_month, profit, average_profit_margin
FROM $month_measures
ORDER BY year, month
