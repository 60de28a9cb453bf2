WITH places AS (
    SELECT
        3 - bit_count(grouping(region, state, city)) AS depth, region, state, city, sum(revenue) AS revenue,
        sum(profit) AS profit, count(DISTINCT transaction_id) AS orders, count(DISTINCT customer_id) AS customers
    FROM $cleaned_sales
    GROUP BY ROLLUP (region, state, city)
    HAVING count(*) > 0
)
SELECT
    ['total', 'region', 'state', 'city'][place.depth + 1] AS level, place.region, place.state, place.city,
    place.revenue::DOUBLE AS revenue, place.profit::DOUBLE AS profit, place.orders, place.customers,
    100 * place.revenue / nullif(parent.revenue, 0) AS share_of_parent
FROM places AS place LEFT JOIN places AS parent ON parent.depth = place.depth - 1
    AND (parent.depth < 1 OR parent.region = place.region)
    AND (parent.depth < 2 OR parent.state IS NOT DISTINCT FROM place.state)
