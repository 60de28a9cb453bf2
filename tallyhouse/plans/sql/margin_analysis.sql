WITH keyed AS (SELECT *, category AS key FROM $cleaned_sales), extremes AS (
    SELECT key, min(profit_margin)::DOUBLE AS minimum_profit_margin, max(profit_margin)::DOUBLE AS maximum_profit_margin
    FROM keyed
    GROUP BY key
)
SELECT key AS category, average_profit_margin, minimum_profit_margin, maximum_profit_margin, profit
FROM $group_measures JOIN extremes USING (key)
ORDER BY average_profit_margin DESC, category
