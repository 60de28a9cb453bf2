WITH wishes AS (FROM saved_views)
SELECT
    view_id, count(revenue) AS transactions, coalesce(sum(revenue), 0)::DOUBLE AS revenue,
    coalesce(sum(profit), 0)::DOUBLE AS profit, coalesce(sum(quantity), 0)::BIGINT AS units_sold
FROM saved_views LEFT JOIN $view_matches USING (view_id)
GROUP BY view_id
