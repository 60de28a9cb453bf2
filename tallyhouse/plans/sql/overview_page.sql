WITH sales AS (
    FROM $cleaned_sales WHERE order_date >= '2024-04-01' AND lower(sales_channel) = 'online'
), months AS (
    SELECT *, row_number() OVER (ORDER BY year_month) AS position FROM $month_measures
), statuses AS (
    SELECT
        order_status, count(*) AS transactions, sum(revenue) AS revenue, sum(profit) AS profit,
        100 * count(*) / sum(count(*)) OVER () AS percentage
    FROM sales
    GROUP BY order_status
), records(section, position, record) AS (
    FROM $performance_records
    UNION ALL SELECT 'overview_kpis', 1, to_json(figures) FROM $headline_figures AS figures
    UNION ALL
    SELECT 'monthly_sales', position, to_json(struct_pack(year, month, year_month, revenue, orders, units_sold))
    FROM months
    UNION ALL
    SELECT 'monthly_profit', position, to_json(struct_pack(year, month, year_month, profit, average_profit_margin))
    FROM months
    UNION ALL
    SELECT 'top_products', rank, to_json(entry) FROM $product_rankings AS entry WHERE sort_by = 'revenue' AND rank <= 8
    UNION ALL
    SELECT 'order_status_distribution', row_number() OVER (ORDER BY transactions DESC, order_status), to_json(statuses)
    FROM statuses
    UNION ALL
    SELECT 'reporting_period', 1, to_json({first_month: min(year_month), last_month: max(year_month)})
    FROM sales HAVING count(*) > 0
)
FROM $page_cells
