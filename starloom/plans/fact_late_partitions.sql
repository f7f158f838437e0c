-- fact_late_partitions: months the later batch touches, fact rows before and after.

WITH before AS (
    SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month, count(*) AS n
    FROM sales_raw WHERE sale_date IS NOT NULL AND sale_customer_id IS NOT NULL AND sale_seller_id IS NOT NULL AND sale_product_id IS NOT NULL AND store_name IS NOT NULL AND supplier_name IS NOT NULL GROUP BY 1, 2
), batch AS (
    SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month, count(*) AS n
    FROM sales_raw_delta WHERE sale_date IS NOT NULL AND sale_customer_id IS NOT NULL AND sale_seller_id IS NOT NULL AND sale_product_id IS NOT NULL AND store_name IS NOT NULL AND supplier_name IS NOT NULL GROUP BY 1, 2
)
SELECT batch.year, batch.month, CAST(coalesce(before.n, 0) AS BIGINT) AS rows_before,
       CAST(coalesce(before.n, 0) + batch.n AS BIGINT) AS rows_after
FROM batch LEFT JOIN before ON before.year = batch.year AND before.month = batch.month
