WITH sales AS $cleaned_sales, slices(chart, name, amount) AS (
    SELECT 'category_revenue', category, sum(revenue) FROM sales GROUP BY category
    UNION ALL SELECT 'region_revenue', region, sum(revenue) FROM sales GROUP BY region
    UNION ALL SELECT 'segment_customers', customer_segment, count(DISTINCT customer_id) FROM sales
    GROUP BY customer_segment
    UNION ALL SELECT 'status_transactions', order_status, count(*) FROM sales GROUP BY order_status
)
SELECT chart, name, amount::DOUBLE AS amount, 100 * amount / nullif(sum(amount) OVER (PARTITION BY chart), 0) AS share
FROM slices
