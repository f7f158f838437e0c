-- mart_seasonality: revenue per selling day of each month and weekday, against all days.
WITH sales AS (
    SELECT * FROM sales_raw
    WHERE sale_date IS NOT NULL AND sale_customer_id IS NOT NULL AND sale_seller_id IS NOT NULL AND sale_product_id IS NOT NULL AND store_name IS NOT NULL AND supplier_name IS NOT NULL
), seasons AS (
    SELECT 'month' AS kind, month(sale_date) AS number, monthname(sale_date) AS name, * FROM sales
    UNION ALL
    SELECT 'weekday', dayofweek(sale_date) + 1, dayname(sale_date), * FROM sales
), average AS (
    SELECT CAST(sum(sale_total_price) AS DOUBLE) / count(DISTINCT sale_date) AS daily FROM sales
)
SELECT kind, CAST(number AS INTEGER), name, count(DISTINCT sale_date), CAST(sum(sale_total_price) AS DECIMAL(22,2)),
       CAST(sum(sale_quantity) AS BIGINT), CAST(sum(sale_total_price) AS DOUBLE) / count(DISTINCT sale_date),
       CAST(sum(sale_total_price) AS DOUBLE) / count(DISTINCT sale_date) / nullif((SELECT daily FROM average), 0)
FROM seasons GROUP BY kind, number, name
