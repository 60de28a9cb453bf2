WITH everything AS $cleaned_sales
SELECT 'region' AS dimension, region AS value FROM everything
UNION SELECT 'category', category FROM everything
UNION SELECT 'customer_segment', customer_segment FROM everything
UNION SELECT 'sales_channel', sales_channel FROM everything
UNION SELECT 'min_date', min(order_date)::VARCHAR FROM everything
UNION SELECT 'max_date', max(order_date)::VARCHAR FROM everything
ORDER BY dimension, value
