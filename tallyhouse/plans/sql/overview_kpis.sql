WITH sales AS $cleaned_sales
FROM $headline_figures
