SELECT
    delivered.transaction_id, delivered.order_date, delivered.customer_id, delivered.product_id,
    if(place > 1, 'duplicate', reason) AS reason
FROM $assessed_sales
WHERE place > 1 OR reason IS NOT NULL
