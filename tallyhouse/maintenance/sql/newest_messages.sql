SELECT *, count(*) OVER (PARTITION BY transaction_id) AS versions
FROM $valid_messages
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY changed_at DESC, message_id DESC) = 1
