-- Reads `sales`. The public columns of cleaned lines, with their message's columns where they have them.
SELECT
    transaction_id, order_date, customer_id, customer_name, customer_segment, product_id, product_name, category,
    sub_category, region, state, city, sales_channel, quantity, unit_price::DOUBLE AS unit_price,
    discount::DOUBLE AS discount, revenue::DOUBLE AS revenue, cost::DOUBLE AS cost, profit::DOUBLE AS profit,
    payment_method, order_status, revenue_is_valid, cost_is_valid, discount_amount::DOUBLE AS discount_amount,
    profit_margin::DOUBLE AS profit_margin, year, month, COLUMNS('year_month|message_id|changed_at')
FROM sales
