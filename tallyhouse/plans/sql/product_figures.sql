-- Reads `sales`.
SELECT
    coalesce(sum(revenue), 0)::DOUBLE AS total_product_revenue,
    coalesce(sum(profit), 0)::DOUBLE AS total_product_profit,
    coalesce(sum(quantity), 0)::BIGINT AS units_sold, count(DISTINCT product_id) AS number_products,
    coalesce(
        (SELECT category FROM sales GROUP BY category ORDER BY sum(revenue) DESC, category LIMIT 1), '—'
    ) AS best_performing_category
FROM sales
