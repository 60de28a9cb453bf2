WITH sales AS (
    FROM $cleaned_sales WHERE order_date BETWEEN '2025-01-01' AND '2025-12-31' AND lower(region) = 'south'
), keyed AS (
    SELECT *, unnest([{section: 'category_performance', name: category},
        {section: 'regional_performance', name: region}]) AS key
    FROM sales
), records(section, position, record) AS (
    SELECT 'kpis', 1, to_json(struct_pack(
        revenue := total_revenue, profit := total_profit, orders := total_orders, units_sold := units_sold,
        profit_margin := profit_margin, average_order_value := average_order_value
    ))
    FROM $headline_figures
    UNION ALL
    SELECT 'revenue_trend', row_number() OVER (ORDER BY year_month),
        to_json({period: year_month, revenue: revenue, profit: profit, orders: orders})
    FROM $month_measures
    UNION ALL
    SELECT key.section, row_number() OVER (PARTITION BY key.section ORDER BY revenue DESC, key.name),
        to_json({name: key.name, revenue: revenue, profit: profit, orders: orders})
    FROM $group_measures
    UNION ALL
    SELECT 'top_products', rank, to_json({name: product_name, revenue: revenue, profit: profit, orders: orders})
    FROM $product_rankings WHERE sort_by = 'revenue' AND rank <= 6
    UNION ALL
    SELECT 'transactions', position, to_json({
        order_id: transaction_id, order_date: order_date, region: region, category: category, product: product_name,
        customer: customer_name, quantity: quantity, revenue: revenue, profit: profit
    })
    FROM $latest_lines
    UNION ALL
    SELECT 'filters', row_number() OVER (ORDER BY dimension, value), to_json(choice) FROM $filter_options AS choice
)
FROM $page_cells
