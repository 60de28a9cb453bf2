-- Reads `sales`. All products ranked by each of the three measures.
WITH keyed AS (SELECT *, struct_pack(product_id, product_name, category) AS key FROM sales)
SELECT
    sort_by,
    row_number() OVER (
        PARTITION BY sort_by
        ORDER BY
            CASE sort_by WHEN 'revenue' THEN revenue_cents WHEN 'profit' THEN profit_cents ELSE units_sold END DESC,
            key.product_name NULLS FIRST, key.product_id, key.category
    )::INTEGER AS rank,
    key.*, revenue, profit, orders, units_sold, margin AS profit_margin
FROM $group_measures, unnest(['revenue', 'profit', 'units_sold']) AS measures(sort_by)
