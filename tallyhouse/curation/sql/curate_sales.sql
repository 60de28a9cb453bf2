WITH sales AS $cleaned_sales
FROM $sales_records
