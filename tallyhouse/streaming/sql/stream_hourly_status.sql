SELECT
    to_timestamp(3600 * floor(epoch(changed_at) / 3600)) AS hour_start, order_status, count(*) AS messages,
    sum(revenue)::DOUBLE AS revenue
FROM $valid_messages
WHERE delay_seconds <= 24 * 3600
GROUP BY ALL
