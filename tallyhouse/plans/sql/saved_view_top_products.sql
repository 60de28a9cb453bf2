SELECT
    view_id,
    row_number() OVER (
        PARTITION BY view_id
        ORDER BY sum(CASE sort_by WHEN 'profit' THEN profit WHEN 'units_sold' THEN quantity ELSE revenue END) DESC,
            product_name NULLS FIRST, product_id, category
    )::INTEGER AS rank,
    product_id, product_name, category, sum(revenue)::DOUBLE AS revenue, sum(profit)::DOUBLE AS profit,
    sum(quantity)::BIGINT AS units_sold
FROM saved_views JOIN $first_choice_matches USING (view_id)
WHERE coalesce(row_limit, 10) BETWEEN 1 AND 50
GROUP BY view_id, row_limit, product_id, product_name, category
QUALIFY rank <= coalesce(row_limit, 10)
