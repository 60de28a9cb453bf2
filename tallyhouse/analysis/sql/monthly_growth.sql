WITH months AS (
    SELECT category, year_month, year, 12 * year + month AS number, sum(revenue) AS revenue FROM $cleaned_sales
    GROUP BY ALL
)
SELECT
    this.category, this.year_month, this.revenue::DOUBLE AS revenue,
    100 * (this.revenue - last_month.revenue) / nullif(last_month.revenue, 0) AS month_growth,
    100 * (this.revenue - last_year.revenue) / nullif(last_year.revenue, 0) AS year_growth,
    sum(this.revenue) OVER (PARTITION BY this.category, this.year ORDER BY this.number)::DOUBLE AS year_to_date
FROM months AS this
LEFT JOIN months AS last_month ON last_month.category = this.category AND last_month.number = this.number - 1
LEFT JOIN months AS last_year ON last_year.category = this.category AND last_year.number = this.number - 12
