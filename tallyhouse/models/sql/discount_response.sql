SELECT
    category, customer_segment, count(*) AS transactions,
    CASE WHEN count(DISTINCT discount) > 1
        THEN if(count(DISTINCT quantity) > 1, regr_slope(ln(quantity), discount), 0) END AS slope,
    avg(ln(quantity)) - slope * avg(discount) AS intercept,
    CASE WHEN count(DISTINCT discount) > 1 AND count(DISTINCT quantity) > 1
        THEN pow(corr(ln(quantity), discount), 2) END AS r_squared
FROM $cleaned_sales
GROUP BY category, customer_segment
