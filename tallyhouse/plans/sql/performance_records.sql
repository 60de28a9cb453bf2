-- Reads `sales`. The performance sections that pages choose from, as JSON records.
WITH keyed AS (
    SELECT *, unnest([
        {section: 'category_performance', field: 'category', name: category},
        {section: 'region_performance', field: 'region', name: region},
        {section: 'segment_performance', field: 'customer_segment', name: customer_segment},
        {section: 'channel_performance', field: 'sales_channel', name: sales_channel}
    ]) AS key
    FROM sales
)
SELECT
    key.section,
    row_number() OVER (PARTITION BY key.section ORDER BY revenue DESC, key.name) AS position,
    json_merge_patch(to_json(figures), json_object('key', NULL, key.field, key.name)) AS record
FROM $group_performance AS figures
