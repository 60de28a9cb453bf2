WITH cells AS (
    SELECT
        nullif(COLUMNS(['order_id', 'region', 'category', 'product', 'customer']), '') AS '\0',
        regexp_extract(trim(order_date, ' '), '(?s)\A(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[ T].*)?)?)?\z', ['y', 'm', 'd'])
            AS day,
        TRY_CAST(regexp_extract(trim(quantity, ' '), '\A[+-]?\d+\z') AS INTEGER) AS quantity,
        TRY_CAST(regexp_extract(
            trim(COLUMNS(['unit_price', 'unit_cost', 'discount']), ' '), '\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z'
        ) AS DECIMAL(20, 8)) AS '\0'
    FROM ledger_entries
), priced AS (
    SELECT
        *,
        TRY_CAST(concat_ws('-', day.y, coalesce(nullif(day.m, ''), '1'), coalesce(nullif(day.d, ''), '1')) AS DATE)
            AS order_date,
        round(unit_price * quantity * (1 - discount), 2) AS revenue
    FROM cells
    WHERE day.y > '0000'
)
SELECT *, round(revenue - unit_cost * quantity, 2) AS profit, left(order_date::VARCHAR, 7) AS year_month
FROM priced
WHERE order_id IS NOT NULL AND order_date IS NOT NULL
