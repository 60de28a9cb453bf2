SELECT
    year_month, category, count(*) AS entries, count(*) - count(revenue) AS unpriced_entries,
    sum(revenue)::DOUBLE AS revenue, sum(profit)::DOUBLE AS profit, sum(quantity)::BIGINT AS units_sold
FROM $priced_ledger
WHERE region = 'South'
GROUP BY ALL
