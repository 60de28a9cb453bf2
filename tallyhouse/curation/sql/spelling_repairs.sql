WITH cells AS (
    SELECT
        unnest([
            'customer_segment', 'category', 'region', 'state', 'city', 'sales_channel', 'payment_method', 'order_status'
        ]) AS column_name,
        unnest([
            delivered.customer_segment, delivered.category, delivered.region, delivered.state, delivered.city,
            delivered.sales_channel, delivered.payment_method, delivered.order_status
        ]) AS raw_value,
        unnest([customer_segment, category, region, state, city, sales_channel, payment_method, order_status])
            AS clean_value
    FROM $assessed_sales
)
SELECT *, count(*) AS row_count
FROM cells
WHERE raw_value IS DISTINCT FROM clean_value
GROUP BY ALL
