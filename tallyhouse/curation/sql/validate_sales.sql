SELECT
    transaction_id, order_date, customer_id, customer_name, customer_segment, product_id, product_name, category,
    sub_category, region, state, city, sales_channel, payment_method, order_status,
    if(place > 1, 'duplicate', reason) AS reason
FROM $assessed_sales
