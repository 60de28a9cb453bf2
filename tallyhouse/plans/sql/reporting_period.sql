SELECT
    min(order_date) AS min_date, max(order_date) AS max_date,
    min(year_month) AS first_month, max(year_month) AS last_month
FROM $cleaned_sales
