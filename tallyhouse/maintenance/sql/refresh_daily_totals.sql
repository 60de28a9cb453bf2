WITH earlier AS (
    SELECT order_date, region, category, sum(revenue) AS revenue_before FROM $cleaned_sales GROUP BY ALL
)
SELECT
    order_date, region, category, count(*) AS transactions, sum(revenue)::DOUBLE AS revenue,
    sum(profit)::DOUBLE AS profit,
    sum(quantity)::BIGINT AS units_sold, (sum(revenue) - coalesce(max(revenue_before), 0))::DOUBLE AS revenue_change
FROM $merged_sales LEFT JOIN earlier USING (order_date, region, category)
GROUP BY order_date, region, category
