WITH sales AS (
    FROM $cleaned_sales WHERE order_date <= '2024-12-31' AND lower(category) = 'clothing'
), records(section, position, record) AS (
    FROM $performance_records WHERE section = 'region_performance'
    UNION ALL SELECT 'overview_kpis', 1, to_json(figures) FROM $headline_figures AS figures
)
FROM $page_cells
