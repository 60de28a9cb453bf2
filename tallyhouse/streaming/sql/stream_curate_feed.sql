WITH sales AS $valid_messages
SELECT message_id, changed_at, * EXCLUDE (message_id, changed_at)
FROM $sales_records
