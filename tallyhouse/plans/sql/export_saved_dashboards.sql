WITH matched AS $first_choice_matches, keyed AS (
    SELECT *, unnest(list_transform([
        {section: 'revenue_trend', name: year_month, entry: []},
        {section: 'category_performance', name: category, entry: []},
        {section: 'regional_performance', name: region, entry: []},
        {section: 'top_products', name: product_name, entry: [product_id, category]}
    ], lambda part: struct_insert(part, view := view_id))) AS key
    FROM matched
), bars AS (
    SELECT *, row_number() OVER (
        PARTITION BY key.view, key.section
        ORDER BY if(key.section = 'revenue_trend', 0, revenue_cents) DESC, key.name NULLS FIRST, key.entry
    ) AS position
    FROM $group_measures
), latest AS (
    SELECT *, row_number() OVER (
        PARTITION BY view_id
        ORDER BY order_date DESC, revenue DESC, transaction_id, region, category, product_name NULLS FIRST,
            customer_name, quantity, profit
    ) AS position
    FROM matched
), options AS $filter_options, records(view_id, path, record) AS (
    SELECT view_id, 'kpis', json_merge_patch(to_json(kpis), '{"view_id": null}') FROM $saved_view_kpis AS kpis
    UNION ALL
    SELECT key.view, key.section || '.' || position, json_object(
        if(key.section = 'revenue_trend', 'period', 'name'), key.name, 'revenue', revenue, 'profit', profit, 'orders', orders
    )
    FROM bars WHERE key.section <> 'top_products' OR position <= 6
    UNION ALL
    SELECT view_id, 'transactions.' || position, to_json({
        order_id: transaction_id, order_date: order_date, region: region, category: category, product: product_name,
        customer: customer_name, quantity: quantity, revenue: revenue::DOUBLE, profit: profit::DOUBLE
    })
    FROM latest WHERE position <= 12
    UNION ALL
    SELECT view_id, 'filters', json_object(dimension, value) FROM saved_views, options WHERE dimension LIKE '%date'
    UNION ALL
    SELECT view_id, 'filters.' || replace(dimension || 's', 'ys', 'ies'),
        json_object((row_number() OVER (PARTITION BY view_id, dimension ORDER BY value))::VARCHAR, value)
    FROM saved_views, options WHERE dimension NOT LIKE '%date'
), fields AS (
    SELECT *, unnest(json_keys(record)) AS field, unnest(json_extract(record, '$$.*')) AS leaf FROM records
)
SELECT
    view_id, path || '.' || field AS path,
    CASE coalesce(json_type(leaf), 'NULL') WHEN 'VARCHAR' THEN 'text' WHEN 'NULL' THEN 'null' ELSE 'number' END AS kind,
    CASE WHEN kind = 'text' THEN leaf ->> '$$' END AS text_value,
    CASE WHEN kind = 'number' THEN (leaf ->> '$$')::DECIMAL(38, 2)::DOUBLE END AS number_value
FROM fields
UNION ALL
SELECT view_id, list, 'empty_list', NULL, NULL
FROM saved_views, unnest([
    'revenue_trend', 'category_performance', 'regional_performance', 'top_products', 'transactions',
    'filters.regions', 'filters.categories', 'filters.customer_segments', 'filters.sales_channels'
]) AS lists(list)
WHERE NOT EXISTS (FROM records WHERE records.view_id = saved_views.view_id AND starts_with(path, list))
