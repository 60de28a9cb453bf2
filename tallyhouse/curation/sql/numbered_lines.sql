-- Reads `raw`. Each raw line with its `place` among the lines of its untrimmed id; place 1 is the one to keep.
SELECT *, raw AS delivered, row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY
        order_date NULLS FIRST, customer_id NULLS FIRST, customer_name NULLS FIRST, customer_segment NULLS FIRST,
        product_id NULLS FIRST, product_name NULLS FIRST, category NULLS FIRST, sub_category NULLS FIRST,
        region NULLS FIRST, state NULLS FIRST, city NULLS FIRST, sales_channel NULLS FIRST, quantity NULLS FIRST,
        unit_price NULLS FIRST, discount NULLS FIRST, revenue NULLS FIRST, cost NULLS FIRST, profit NULLS FIRST,
        payment_method NULLS FIRST, order_status NULLS FIRST, raw
) AS place
FROM raw
