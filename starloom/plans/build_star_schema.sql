-- build_star_schema: rows written per star table.
SELECT 'dim_customer' AS table_name, CAST(count(DISTINCT sale_customer_id) AS BIGINT) AS rows FROM sales_raw
UNION ALL
SELECT 'dim_seller' AS table_name, CAST(count(DISTINCT sale_seller_id) AS BIGINT) AS rows FROM sales_raw
UNION ALL
SELECT 'dim_product' AS table_name, CAST(count(DISTINCT sale_product_id) AS BIGINT) AS rows FROM sales_raw
UNION ALL
SELECT 'dim_store' AS table_name, CAST(count(DISTINCT store_name) AS BIGINT) AS rows FROM sales_raw
UNION ALL
SELECT 'dim_supplier' AS table_name, CAST(count(DISTINCT supplier_name) AS BIGINT) AS rows FROM sales_raw
UNION ALL
SELECT 'dim_date' AS table_name, CAST(count(DISTINCT sale_date) AS BIGINT) AS rows FROM sales_raw
UNION ALL
SELECT 'fact_sales' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM sales_raw WHERE sale_date IS NOT NULL AND sale_customer_id IS NOT NULL AND sale_seller_id IS NOT NULL AND sale_product_id IS NOT NULL AND store_name IS NOT NULL AND supplier_name IS NOT NULL
UNION ALL
SELECT 'fact_rejects' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM sales_raw WHERE NOT (sale_date IS NOT NULL AND sale_customer_id IS NOT NULL AND sale_seller_id IS NOT NULL AND sale_product_id IS NOT NULL AND store_name IS NOT NULL AND supplier_name IS NOT NULL)
