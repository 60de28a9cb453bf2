WITH sales AS $merged_sales
FROM $sales_records
