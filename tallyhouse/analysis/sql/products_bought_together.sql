WITH contents AS (
    SELECT customer_id, order_date, product_id, count(*) OVER (PARTITION BY product_id) AS holding
    FROM $cleaned_sales
    WHERE customer_id <> 'C-00000000'
    GROUP BY customer_id, order_date, product_id
)
SELECT
    a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets, a.holding AS baskets_a,
    b.holding AS baskets_b,
    count(*) * (SELECT count(DISTINCT (customer_id, order_date)) FROM contents) / (a.holding * b.holding) AS lift
FROM contents AS a JOIN contents AS b USING (customer_id, order_date)
WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.holding, b.holding
HAVING count(*) >= 3
