SELECT 'healthy' AS status, count(*) AS records_processed
FROM $cleaned_sales
