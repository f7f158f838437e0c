-- mart_period_mom: revenue against the previous month with sales.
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
SELECT year, month, revenue, prev_revenue, CAST(revenue - prev_revenue AS DECIMAL(23,2)) AS delta,
       CASE WHEN CAST(prev_revenue AS DOUBLE) <> 0 THEN CAST(revenue - prev_revenue AS DOUBLE) / CAST(prev_revenue AS DOUBLE) END AS pct
FROM (SELECT *, lag(revenue) OVER (ORDER BY year, month) AS prev_revenue FROM monthly) AS m
