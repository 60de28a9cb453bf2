SELECT
    transaction_id, order_date::VARCHAR AS order_date, region, category, product_name, customer_name, quantity,
    round(unit_price, 2)::DOUBLE AS unit_price, round(discount, 2)::DOUBLE AS discount, revenue::DOUBLE AS revenue,
    profit::DOUBLE AS profit,
    CASE WHEN NOT isfinite(reported_revenue) THEN 0
        ELSE coalesce(TRY_CAST(reported_revenue::VARCHAR AS DECIMAL(18, 2))::DOUBLE, reported_revenue)
    END AS reported_revenue
FROM $cleaned_sales
