SELECT
    CASE WHEN discount = 0 THEN 'No discount' WHEN discount <= 0.05 THEN '1-5%' WHEN discount <= 0.10 THEN '6-10%'
        WHEN discount <= 0.15 THEN '11-15%' ELSE '16%+' END AS discount_band,
    count(*) AS transactions, avg(discount) AS average_discount, sum(discount_amount)::DOUBLE AS discount_amount,
    sum(revenue)::DOUBLE AS revenue, sum(profit)::DOUBLE AS profit
FROM $cleaned_sales
GROUP BY discount_band
ORDER BY discount_amount DESC, discount_band
