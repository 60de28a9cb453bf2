WITH keyed AS (SELECT *, view_id AS key FROM $first_choice_matches)
SELECT
    view_id, coalesce(revenue, 0) AS revenue, coalesce(profit, 0) AS profit, coalesce(orders, 0) AS orders,
    coalesce(units_sold, 0) AS units_sold, coalesce(margin, 0) AS profit_margin,
    coalesce(revenue_per_line, 0) AS average_order_value
FROM saved_views LEFT JOIN $group_measures ON key = view_id
