WITH sales AS $cleaned_sales
FROM $product_figures
