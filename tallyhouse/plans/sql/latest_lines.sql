-- Reads `sales`.
SELECT
    transaction_id, order_date, region, category, product_name, customer_name, quantity, revenue::DOUBLE AS revenue,
    profit::DOUBLE AS profit,
    row_number() OVER (
        ORDER BY order_date DESC, revenue DESC, transaction_id, region, category, product_name NULLS FIRST,
            customer_name, quantity, profit
    ) AS position
FROM sales
QUALIFY position <= 12
