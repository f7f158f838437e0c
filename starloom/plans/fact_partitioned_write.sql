-- fact_partitioned_write: sales per year-month partition.

SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS rows
FROM sales_raw WHERE sale_date IS NOT NULL AND sale_customer_id IS NOT NULL AND sale_seller_id IS NOT NULL AND sale_product_id IS NOT NULL AND store_name IS NOT NULL AND supplier_name IS NOT NULL GROUP BY 1, 2
