WITH lines AS (SELECT DISTINCT ON (message_id) * FROM transaction_feed)
SELECT *, (epoch_us(received_at) - epoch_us(changed_at)) / 1e6 AS delay_seconds
FROM $assessed_lines
