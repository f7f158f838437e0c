-- mart_monthly_avg_order: orders and average order per month.
-- Members are picked with the library's tie-break.
WITH sales AS (
    SELECT * FROM sales_raw
    WHERE sale_date IS NOT NULL AND sale_customer_id IS NOT NULL AND sale_seller_id IS NOT NULL AND sale_product_id IS NOT NULL AND store_name IS NOT NULL AND supplier_name IS NOT NULL
)
SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS orders,
       CASE WHEN CAST(count(*) AS DOUBLE) <> 0 THEN CAST(sum(sale_total_price) AS DOUBLE) / CAST(count(*) AS DOUBLE) END AS avg_order_value,
       CASE WHEN CAST(count(*) AS DOUBLE) <> 0 THEN CAST(sum(sale_quantity) AS DOUBLE) / CAST(count(*) AS DOUBLE) END AS avg_quantity
FROM sales GROUP BY 1, 2
