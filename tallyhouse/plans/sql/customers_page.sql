WITH sales AS (
    FROM $cleaned_sales WHERE lower(category) = 'furniture'
), records(section, position, record) AS (
    FROM $performance_records WHERE section = 'segment_performance'
    UNION ALL SELECT 'customer_summary', 1, to_json(figures) FROM $customer_figures AS figures
    UNION ALL SELECT 'top_customers', rank, to_json(entry) FROM $customer_ranking AS entry WHERE rank <= 20
)
FROM $page_cells
