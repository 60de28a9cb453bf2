WITH entries AS (
    SELECT 'sales' AS source, year_month, region, category, revenue, profit FROM $cleaned_sales
    UNION ALL BY NAME
    SELECT 'ledger' AS source, year_month, revenue, profit, nullif(list_aggregate(list_transform(
        string_split(lower(trim(COLUMNS(['region', 'category']), ' ')), ' '), lambda word: upper(word[1]) || word[2:]
    ), 'string_agg', ' '), '') AS '\0'
    FROM $priced_ledger
)
SELECT
    year_month, region, category,
    count(*) FILTER (source = 'sales') AS sales_rows,
    count(*) FILTER (source = 'ledger') AS ledger_rows,
    coalesce(sum(revenue) FILTER (source = 'sales'), 0)::DOUBLE AS sales_revenue,
    coalesce(sum(revenue) FILTER (source = 'ledger'), 0)::DOUBLE AS ledger_revenue,
    coalesce(sum(revenue), 0)::DOUBLE AS total_revenue,
    coalesce(sum(profit), 0)::DOUBLE AS total_profit
FROM entries
GROUP BY ALL
