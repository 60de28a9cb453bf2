-- Reads `keyed`. The figures by which the values of a dimension are compared.
SELECT
    key, revenue, cost, profit, orders, customers, units_sold, average_profit_margin,
    revenue_per_order AS average_order_value, rounded_margin AS profit_margin
FROM $group_measures
