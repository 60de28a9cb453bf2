WITH keyed AS (SELECT *, struct_pack(product_id, product_name, category) AS key FROM $cleaned_sales)
SELECT key.*, revenue, profit, orders, units_sold, margin AS profit_margin
FROM $group_measures
