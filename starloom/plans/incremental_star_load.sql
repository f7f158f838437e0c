-- incremental_star_load: star rows after applying the later batch, and rows it added.
SELECT 'dim_customer' AS table_name,
       CAST((SELECT count(DISTINCT sale_customer_id) FROM (SELECT sale_customer_id FROM sales_raw UNION ALL SELECT sale_customer_id FROM sales_raw_delta) AS u) AS BIGINT) AS rows_after,
       CAST((SELECT count(DISTINCT sale_customer_id) FROM sales_raw_delta WHERE sale_customer_id NOT IN (SELECT sale_customer_id FROM sales_raw WHERE sale_customer_id IS NOT NULL)) AS BIGINT) AS new_rows
UNION ALL
SELECT 'dim_seller' AS table_name,
       CAST((SELECT count(DISTINCT sale_seller_id) FROM (SELECT sale_seller_id FROM sales_raw UNION ALL SELECT sale_seller_id FROM sales_raw_delta) AS u) AS BIGINT) AS rows_after,
       CAST((SELECT count(DISTINCT sale_seller_id) FROM sales_raw_delta WHERE sale_seller_id NOT IN (SELECT sale_seller_id FROM sales_raw WHERE sale_seller_id IS NOT NULL)) AS BIGINT) AS new_rows
UNION ALL
SELECT 'dim_product' AS table_name,
       CAST((SELECT count(DISTINCT sale_product_id) FROM (SELECT sale_product_id FROM sales_raw UNION ALL SELECT sale_product_id FROM sales_raw_delta) AS u) AS BIGINT) AS rows_after,
       CAST((SELECT count(DISTINCT sale_product_id) FROM sales_raw_delta WHERE sale_product_id NOT IN (SELECT sale_product_id FROM sales_raw WHERE sale_product_id IS NOT NULL)) AS BIGINT) AS new_rows
UNION ALL
SELECT 'dim_store' AS table_name,
       CAST((SELECT count(DISTINCT store_name) FROM (SELECT store_name FROM sales_raw UNION ALL SELECT store_name FROM sales_raw_delta) AS u) AS BIGINT) AS rows_after,
       CAST((SELECT count(DISTINCT store_name) FROM sales_raw_delta WHERE store_name NOT IN (SELECT store_name FROM sales_raw WHERE store_name IS NOT NULL)) AS BIGINT) AS new_rows
UNION ALL
SELECT 'dim_supplier' AS table_name,
       CAST((SELECT count(DISTINCT supplier_name) FROM (SELECT supplier_name FROM sales_raw UNION ALL SELECT supplier_name FROM sales_raw_delta) AS u) AS BIGINT) AS rows_after,
       CAST((SELECT count(DISTINCT supplier_name) FROM sales_raw_delta WHERE supplier_name NOT IN (SELECT supplier_name FROM sales_raw WHERE supplier_name IS NOT NULL)) AS BIGINT) AS new_rows
UNION ALL
SELECT 'dim_date' AS table_name,
       CAST((SELECT count(DISTINCT sale_date) FROM (SELECT sale_date FROM sales_raw UNION ALL SELECT sale_date FROM sales_raw_delta) AS u) AS BIGINT) AS rows_after,
       CAST((SELECT count(DISTINCT sale_date) FROM sales_raw_delta WHERE sale_date NOT IN (SELECT sale_date FROM sales_raw WHERE sale_date IS NOT NULL)) AS BIGINT) AS new_rows
UNION ALL
SELECT 'fact_sales' AS table_name,
       CAST((SELECT count(*) FROM sales_raw WHERE sale_date IS NOT NULL AND sale_customer_id IS NOT NULL AND sale_seller_id IS NOT NULL AND sale_product_id IS NOT NULL AND store_name IS NOT NULL AND supplier_name IS NOT NULL) + (SELECT count(*) FROM sales_raw_delta WHERE sale_date IS NOT NULL AND sale_customer_id IS NOT NULL AND sale_seller_id IS NOT NULL AND sale_product_id IS NOT NULL AND store_name IS NOT NULL AND supplier_name IS NOT NULL) AS BIGINT) AS rows_after,
       CAST((SELECT count(*) FROM sales_raw_delta WHERE sale_date IS NOT NULL AND sale_customer_id IS NOT NULL AND sale_seller_id IS NOT NULL AND sale_product_id IS NOT NULL AND store_name IS NOT NULL AND supplier_name IS NOT NULL) AS BIGINT) AS new_rows
