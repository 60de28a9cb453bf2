WITH known AS (
    FROM $valid_messages
    WHERE changed_at <= TIMESTAMPTZ '2026-02-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY changed_at DESC, message_id DESC) = 1
), states AS (
    SELECT year_month, revenue AS earlier FROM $cleaned_sales ANTI JOIN known USING (transaction_id)
    UNION ALL BY NAME
    SELECT year_month, revenue AS earlier FROM known
    UNION ALL BY NAME
    SELECT year_month, revenue AS latest FROM $merged_sales
)
SELECT
    year_month, count(earlier) AS transactions_then, count(latest) AS transactions_now,
    coalesce(sum(earlier), 0)::DOUBLE AS revenue_then, coalesce(sum(latest), 0)::DOUBLE AS revenue_now,
    (coalesce(sum(latest), 0) - coalesce(sum(earlier), 0))::DOUBLE AS revenue_change
FROM states
GROUP BY year_month
