SELECT
    transaction_id, message_id, changed_at, versions, order_date, customer_id, product_id, order_status, quantity,
    revenue::DOUBLE AS revenue, profit::DOUBLE AS profit
FROM $newest_messages
