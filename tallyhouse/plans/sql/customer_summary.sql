WITH sales AS $cleaned_sales
FROM $customer_figures
