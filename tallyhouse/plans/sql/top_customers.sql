WITH sales AS $cleaned_sales
FROM $customer_ranking
WHERE rank <= 10
ORDER BY rank
