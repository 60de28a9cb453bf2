WITH wishes AS (
    SELECT * REPLACE (
        regions[:1] AS regions, categories[:1] AS categories, customer_segments[:1] AS customer_segments,
        sales_channels[:1] AS sales_channels
    )
    FROM saved_views
)
FROM $view_matches
