WITH sales AS $cleaned_sales
FROM $product_rankings
WHERE rank <= 10
ORDER BY sort_by, rank
