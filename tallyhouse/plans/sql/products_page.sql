WITH sales AS (
    FROM $cleaned_sales WHERE lower(customer_segment) = 'corporate'
), entry AS $product_rankings, records(section, position, record) AS (
    FROM $performance_records WHERE section = 'category_performance'
    UNION ALL SELECT 'product_summary', 1, to_json(figures) FROM $product_figures AS figures
    UNION ALL SELECT 'top_revenue', rank, to_json(entry) FROM entry WHERE sort_by = 'revenue' AND rank <= 10
    UNION ALL SELECT 'top_profit', rank, to_json(entry) FROM entry WHERE sort_by = 'profit' AND rank <= 10
    UNION ALL SELECT 'product_table', rank, to_json(entry) FROM entry WHERE sort_by = 'units_sold' AND rank <= 50
)
FROM $page_cells
