-- Each cleaned line once for every logged request that it matches.
WITH terms AS (
    SELECT request_id, start_date, end_date, lower(regexp_replace(
        nullif(COLUMNS(['region', 'category', 'customer_segment', 'sales_channel']), ''),
        '\A[\s\pZ]+|[\s\pZ]+\z', '', 'g'
    )) AS 'asked_\0'
    FROM filter_requests
), sales AS MATERIALIZED (
    SELECT
        order_date, customer_id, order_status, quantity, revenue, profit,
        lower(COLUMNS(['region', 'category', 'customer_segment', 'sales_channel'])) AS '\0'
    FROM $cleaned_sales
)
FROM terms JOIN sales ON order_date BETWEEN coalesce(start_date, '-infinity') AND coalesce(end_date, 'infinity')
    AND coalesce(asked_region = region, true)
    AND coalesce(asked_category = category, true)
    AND coalesce(asked_customer_segment = customer_segment, true)
    AND coalesce(asked_sales_channel = sales_channel, true)
