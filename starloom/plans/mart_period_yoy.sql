-- mart_period_yoy: revenue against the same month a year before.
-- Members are picked with the library's tie-break.
WITH sales AS (
    SELECT * FROM sales_raw
    WHERE sale_date IS NOT NULL AND sale_customer_id IS NOT NULL AND sale_seller_id IS NOT NULL AND sale_product_id IS NOT NULL AND store_name IS NOT NULL AND supplier_name IS NOT NULL
),
monthly AS (
    SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
           CAST(sum(sale_total_price) AS DECIMAL(22,2)) AS revenue
    FROM sales GROUP BY 1, 2
)
SELECT m.year, m.month, m.revenue, p.revenue AS prev_year_revenue,
       CAST(m.revenue - p.revenue AS DECIMAL(23,2)) AS delta,
       CASE WHEN CAST(p.revenue AS DOUBLE) <> 0 THEN CAST(m.revenue - p.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) END AS pct
FROM monthly m LEFT JOIN monthly p ON p.year = m.year - 1 AND p.month = m.month
