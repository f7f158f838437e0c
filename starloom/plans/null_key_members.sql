-- null_key_members: raw rows per dimension whose business key is NULL.
SELECT 'customer' AS dimension, 'sale_customer_id' AS key_column, CAST(count(*) FILTER (WHERE sale_customer_id IS NULL) AS BIGINT) AS null_key_rows FROM sales_raw
UNION ALL
SELECT 'seller' AS dimension, 'sale_seller_id' AS key_column, CAST(count(*) FILTER (WHERE sale_seller_id IS NULL) AS BIGINT) AS null_key_rows FROM sales_raw
UNION ALL
SELECT 'product' AS dimension, 'sale_product_id' AS key_column, CAST(count(*) FILTER (WHERE sale_product_id IS NULL) AS BIGINT) AS null_key_rows FROM sales_raw
UNION ALL
SELECT 'store' AS dimension, 'store_name' AS key_column, CAST(count(*) FILTER (WHERE store_name IS NULL) AS BIGINT) AS null_key_rows FROM sales_raw
UNION ALL
SELECT 'supplier' AS dimension, 'supplier_name' AS key_column, CAST(count(*) FILTER (WHERE supplier_name IS NULL) AS BIGINT) AS null_key_rows FROM sales_raw
UNION ALL
SELECT 'date' AS dimension, 'sale_date' AS key_column, CAST(count(*) FILTER (WHERE sale_date IS NULL) AS BIGINT) AS null_key_rows FROM sales_raw
