WITH copies AS (SELECT message_id, count(*) AS deliveries FROM transaction_feed GROUP BY message_id)
SELECT
    make_timestamp(epoch_us(received_at))::DATE AS received_date, sum(deliveries)::BIGINT AS deliveries,
    count(*) AS messages, count(reason) AS invalid_messages,
    count(*) FILTER (reason IS NULL AND NOT revenue_is_valid) AS revenue_mismatches,
    count(*) FILTER (delay_seconds > 24 * 3600) AS late_messages, max(delay_seconds) AS max_delay_seconds
FROM $assessed_messages JOIN copies USING (message_id)
GROUP BY received_date
