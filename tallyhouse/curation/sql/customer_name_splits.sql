WITH variants AS (
    SELECT customer_id, customer_name, customer_segment, sum(revenue) AS revenue, max(order_date) AS last_date
    FROM $cleaned_sales
    GROUP BY ALL
)
SELECT
    customer_id, count(*) AS variants, sum(revenue)::DOUBLE AS revenue, max(revenue)::DOUBLE AS largest_variant_revenue,
    first(customer_name ORDER BY last_date DESC, customer_name)
        FILTER (customer_name <> 'Unknown Customer') AS latest_name
FROM variants
GROUP BY customer_id
HAVING count(*) > 1
