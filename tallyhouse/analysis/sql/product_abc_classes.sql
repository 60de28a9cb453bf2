WITH ranked AS (
    SELECT
        product_id, row_number() OVER best_first AS rank, sum(revenue) AS own,
        sum(sum(revenue)) OVER best_first AS so_far, sum(sum(revenue)) OVER () AS total
    FROM $cleaned_sales
    GROUP BY product_id
    WINDOW best_first AS (ORDER BY sum(revenue) DESC, product_id)
)
SELECT
    product_id, rank, own::DOUBLE AS revenue, 100 * so_far / nullif(total, 0) AS cumulative_share,
    CASE WHEN so_far - own < 0.80 * total THEN 'A' WHEN so_far - own < 0.95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
