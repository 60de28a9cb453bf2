SELECT
    transaction_id, row_number() OVER versions::INTEGER AS version, message_id, changed_at AS valid_from,
    lead(changed_at) OVER versions AS valid_to, valid_to IS NULL AS is_current, order_date, order_status,
    revenue::DOUBLE AS revenue, profit::DOUBLE AS profit
FROM $valid_messages
WINDOW versions AS (PARTITION BY transaction_id ORDER BY changed_at, message_id)
