SELECT
    transaction_id, order_date, reported_amount::DOUBLE AS reported_revenue, revenue::DOUBLE AS revenue,
    (reported_amount - revenue)::DOUBLE AS difference, revenue_is_valid
FROM $cleaned_sales
WHERE revenue_is_valid IS NOT TRUE
