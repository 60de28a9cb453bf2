WITH sales AS $cleaned_sales
SELECT
    total_revenue AS revenue, total_profit AS profit, total_orders AS orders, units_sold, profit_margin,
    average_order_value
FROM $headline_figures
