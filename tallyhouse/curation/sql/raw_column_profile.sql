WITH numbers AS (
    SELECT quantity::DOUBLE AS quantity, unit_price, discount, revenue, cost, profit FROM raw_transactions
), texts AS (
    SELECT * EXCLUDE (quantity, unit_price, discount, revenue, cost, profit) FROM raw_transactions
), held AS (
    SELECT column_name, isfinite(cell) AS usable, cell AS size, count(*) AS holders
    FROM numbers UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name, cell
    UNION ALL
    SELECT column_name, trim(cell, ' ') <> '', length(cell), count(*)
    FROM texts UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name, cell
)
SELECT
    column_name,
    coalesce(sum(holders) FILTER (usable IS NULL), 0)::BIGINT AS null_rows,
    coalesce(sum(holders) FILTER (NOT usable), 0)::BIGINT AS unusable_rows,
    count(*) FILTER (usable) AS distinct_values,
    coalesce(max(holders) FILTER (usable), 0) AS top_value_rows,
    min(size) FILTER (usable) AS min_value,
    max(size) FILTER (usable) AS max_value
FROM (DESCRIBE raw_transactions) LEFT JOIN held USING (column_name)
GROUP BY column_name
