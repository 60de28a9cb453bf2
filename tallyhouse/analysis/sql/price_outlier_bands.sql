WITH RECURSIVE kept(product_id, price, rounds) AS (
    SELECT product_id, (10000 * unit_price)::HUGEINT, 0 FROM $cleaned_sales
    UNION ALL
    SELECT product_id, price, rounds + 1
    FROM (
        SELECT *, (n * price - total) * (n * price - total) <= 9 * (n * squares - total * total) AS stays
        FROM (
            SELECT *, count(*) OVER product AS n, sum(price) OVER product AS total, sum(price * price)
                OVER product AS squares
            FROM kept
            WINDOW product AS (PARTITION BY product_id)
        )
    )
    QUALIFY stays AND NOT bool_and(stays) OVER (PARTITION BY product_id)
)
SELECT
    product_id, count(*) AS kept_rows, max(count(*)) OVER product - count(*) AS outlier_rows, rounds,
    avg(price) / 10000 AS mean_price, min(price) / 10000 AS min_price, max(price) / 10000 AS max_price
FROM kept
GROUP BY product_id, rounds
WINDOW product AS (PARTITION BY product_id)
QUALIFY rounds = max(rounds) OVER product
