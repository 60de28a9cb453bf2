WITH sales AS (
    FROM $cleaned_sales
    WHERE order_date BETWEEN '2024-01-01' AND '2025-06-30' AND lower(region) = 'south'
        AND lower(category) = 'electronics' AND lower(customer_segment) = 'consumer' AND lower(sales_channel) = 'online'
)
FROM $sales_records
