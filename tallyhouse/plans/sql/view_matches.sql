-- Reads `wishes`, a table of saved views. Each cleaned line once for every view that it matches.
WITH terms AS (
    SELECT view_id, start_date, end_date, coalesce(list_transform(
        list_filter(
            COLUMNS(['regions', 'categories', 'customer_segments', 'sales_channels']), lambda entry: entry <> ''
        ),
        lambda entry: lower(regexp_replace(entry, '\A[\s\pZ]+|[\s\pZ]+\z', '', 'g'))
    ), []) AS '\0'
    FROM wishes
)
FROM terms JOIN $cleaned_sales ON (start_date IS NULL OR order_date >= start_date)
    AND (end_date IS NULL OR order_date <= end_date)
    AND (len(regions) = 0 OR list_contains(regions, lower(region)))
    AND (len(categories) = 0 OR list_contains(categories, lower(category)))
    AND (len(customer_segments) = 0 OR list_contains(customer_segments, lower(customer_segment)))
    AND (len(sales_channels) = 0 OR list_contains(sales_channels, lower(sales_channel)))
