WITH judged AS (
    SELECT place, broken, if(place > 1, 'duplicate', reason) AS reason FROM $assessed_sales
), counted AS (
    SELECT
        position::INTEGER AS position,
        rule,
        (SELECT count(*) FROM judged WHERE reason = rule) AS rejected_rows,
        (SELECT count(*) FROM judged WHERE place = 1 AND list_contains(broken, rule)) AS breaking_rows
    FROM unnest([
        'duplicate', 'required', 'quantity', 'unit_price', 'discount', 'cost', 'segment', 'channel', 'status',
        'cost_ratio'
    ]) WITH ORDINALITY AS rules(rule, position)
)
SELECT
    position, rule, rejected_rows,
    if(rule IN ('duplicate', 'cost_ratio'), rejected_rows, breaking_rows) AS failing_rows,
    ((SELECT count(*) FROM judged) - sum(rejected_rows) OVER (ORDER BY position))::BIGINT AS rows_left
FROM counted
