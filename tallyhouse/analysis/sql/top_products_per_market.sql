SELECT
    region, year_month, row_number() OVER (market ORDER BY sum(revenue) DESC, product_id)::INTEGER AS rank, product_id,
    sum(revenue)::DOUBLE AS revenue, sum(quantity)::BIGINT AS units_sold,
    100 * sum(revenue) / nullif(sum(sum(revenue)) OVER market, 0) AS share
FROM $cleaned_sales
GROUP BY region, year_month, product_id
WINDOW market AS (PARTITION BY region, year_month)
QUALIFY rank <= 5
