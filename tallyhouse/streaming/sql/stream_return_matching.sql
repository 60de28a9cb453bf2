WITH messages AS $valid_messages, returns AS (
    SELECT transaction_id, customer_id, changed_at AS returned_at, revenue::DOUBLE AS returned_revenue
    FROM messages
    WHERE order_status = 'Returned'
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY changed_at, message_id) = 1
)
SELECT
    returns.transaction_id, returns.customer_id, min(changed_at) AS sold_at, returned_at,
    (epoch_us(returned_at) - epoch_us(sold_at)) / 3600e6 AS hours_to_return, returned_revenue
FROM returns LEFT JOIN messages ON messages.transaction_id = returns.transaction_id AND order_status = 'Completed'
    AND changed_at BETWEEN returned_at - INTERVAL 720 HOURS AND returned_at
GROUP BY returns.transaction_id, returns.customer_id, returned_at, returned_revenue
