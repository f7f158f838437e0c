-- mart_monthly_trends: revenue and units per month.
-- Members are picked with the library's tie-break.
WITH sales AS (
    SELECT * FROM sales_raw
    WHERE sale_date IS NOT NULL AND sale_customer_id IS NOT NULL AND sale_seller_id IS NOT NULL AND sale_product_id IS NOT NULL AND store_name IS NOT NULL AND supplier_name IS NOT NULL
)
SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
       monthname(sale_date) AS month_name,
       CAST(sum(sale_total_price) AS DECIMAL(22,2)) AS monthly_revenue, CAST(sum(sale_quantity) AS BIGINT) AS monthly_quantity
FROM sales GROUP BY 1, 2, 3
