SELECT year_month, count(*) AS row_count, sum(revenue)::DOUBLE AS revenue, count(reason) AS rows_added
FROM $assessed_sales
WHERE place = 1 AND (
    reason IS NULL
    OR broken = ['segment'] AND customer_segment = 'Government' AND year_month BETWEEN '2025-01' AND '2025-06'
)
GROUP BY year_month
