-- Reads `lines`. Each raw line cleaned and enriched, with the rules that it breaks and the first of them as `reason`.
WITH trimmed AS (
    SELECT
        * EXCLUDE (
            transaction_id, customer_id, customer_name, product_id, product_name, sub_category, customer_segment,
            category, region, state, city, sales_channel, payment_method, order_status,
            unit_price, discount, revenue, cost
        ),
        nullif(trim(COLUMNS([
            'transaction_id', 'customer_id', 'customer_name', 'product_id', 'product_name', 'sub_category'
        ]), ' '), '') AS '\0',
        nullif(list_aggregate(list_transform(string_split(lower(trim(COLUMNS([
            'customer_segment', 'category', 'region', 'state', 'city', 'sales_channel', 'payment_method', 'order_status'
        ]), ' ')), ' '), lambda word: upper(word[1]) || word[2:]), 'string_agg', ' '), '') AS '\0',
        TRY_CAST(COLUMNS(['unit_price', 'discount', 'revenue', 'cost'])::VARCHAR AS DECIMAL(19, 4)) AS '\0',
        discount IS NULL AS no_discount,
        revenue AS reported_revenue
    FROM lines
), typed AS (
    SELECT
        * EXCLUDE (revenue) REPLACE (
            CASE WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d') AND order_date >= '0001'
                THEN TRY_CAST(order_date AS DATE) END AS order_date,
            coalesce(customer_name, 'Unknown Customer') AS customer_name,
            coalesce(city, 'Unknown') AS city,
            CASE payment_method WHEN 'Upi' THEN 'UPI' ELSE coalesce(payment_method, 'Unknown') END AS payment_method,
            CASE WHEN abs(unit_price) <= 1000000000000 THEN unit_price END AS unit_price,
            TRY_CAST(CASE WHEN no_discount THEN 0 ELSE discount END AS DECIMAL(5, 4)) AS discount,
            CASE WHEN abs(cost) <= 1000000000000 THEN cost END AS cost
        ),
        CASE WHEN abs(revenue) <= 1000000000000 THEN revenue END AS reported_amount
    FROM trimmed
), priced AS (
    SELECT *, round(quantity * unit_price * (1 - discount), 2) AS revenue FROM typed
), checked AS (
    SELECT *, list_filter([
        if(transaction_id || customer_id || product_id || category || region || order_date IS NULL, 'required', NULL),
        if(quantity > 0, NULL, 'quantity'),
        if(unit_price > 0, NULL, 'unit_price'),
        if(discount BETWEEN 0 AND 0.75, NULL, 'discount'),
        if(cost >= 0, NULL, 'cost'),
        if(customer_segment IN ('Consumer', 'Corporate', 'Small Business', 'Enterprise'), NULL, 'segment'),
        if(sales_channel IN ('Online', 'Retail Store', 'Marketplace', 'Distributor'), NULL, 'channel'),
        if(order_status IN ('Completed', 'Returned', 'Cancelled'), NULL, 'status'),
        if(cost <= 1.25 * revenue, NULL, 'cost_ratio')
    ], lambda rule: rule IS NOT NULL) AS broken,
    (100 * (revenue - round(cost, 2)))::HUGEINT AS profit_cents,
    (100 * revenue)::HUGEINT AS revenue_cents
    FROM priced
)
SELECT
    * REPLACE (round(cost, 2) AS cost, revenue - round(cost, 2) AS profit),
    CASE WHEN reported_revenue IS NOT NULL
        THEN coalesce(abs(reported_amount - revenue) <= 0.02, false) END AS revenue_is_valid,
    true AS cost_is_valid,
    round(quantity * unit_price * discount, 2) AS discount_amount,
    coalesce((20000 * profit_cents + sign(profit_cents) * revenue_cents) // nullif(2 * revenue_cents, 0), 0)
        ::DECIMAL(30) * 0.01 AS profit_margin,
    year(order_date)::INTEGER AS year,
    month(order_date)::INTEGER AS month,
    left(order_date::VARCHAR, 7) AS year_month,
    broken[1] AS reason
FROM checked
