-- Reads `keyed`. The standard measures for each value of its column `key`.
WITH sums AS (
    SELECT
        key, count(*) AS transactions, count(DISTINCT transaction_id) AS orders,
        count(DISTINCT customer_id) AS customers,
        sum(quantity)::BIGINT AS units_sold, sum(revenue)::DOUBLE AS revenue, sum(cost)::DOUBLE AS cost,
        sum(profit)::DOUBLE AS profit, 100 * count(*) FILTER (order_status = 'Returned') / count(*) AS return_rate,
        (100 * sum(revenue))::HUGEINT AS revenue_cents, (100 * sum(profit))::HUGEINT AS profit_cents,
        (100 * sum(profit_margin))::HUGEINT AS margins
    FROM keyed
    GROUP BY key
)
SELECT
    *,
    100 * profit_cents / nullif(revenue_cents, 0) AS margin,
    (20000 * profit_cents + sign(profit_cents) * revenue_cents) // nullif(2 * revenue_cents, 0) / 100 AS rounded_margin,
    (2 * margins + sign(margins) * transactions) // (2 * transactions) / 100 AS average_profit_margin,
    (2 * revenue_cents + orders) // (2 * orders) / 100 AS revenue_per_order,
    revenue_cents / (100 * transactions) AS revenue_per_line
FROM sums
