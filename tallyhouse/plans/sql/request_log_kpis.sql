WITH answers AS (
    SELECT
        request_id, count(*) AS transactions, sum(revenue)::DOUBLE AS revenue, sum(profit)::DOUBLE AS profit,
        sum(quantity)::BIGINT AS units_sold, 100 * sum(profit) / nullif(sum(revenue), 0) AS profit_margin,
        avg(if(order_status = 'Returned', 100, 0)) AS return_rate
    FROM $request_matches
    GROUP BY request_id
)
SELECT request_id, coalesce(COLUMNS(answers.* EXCLUDE (request_id)), 0) AS '\0'
FROM filter_requests LEFT JOIN answers USING (request_id)
