-- fk_orphans: later-batch sales whose key has no member built from sales_raw.
WITH sales AS (
    SELECT * FROM sales_raw_delta
    WHERE sale_date IS NOT NULL AND sale_customer_id IS NOT NULL AND sale_seller_id IS NOT NULL AND sale_product_id IS NOT NULL AND store_name IS NOT NULL AND supplier_name IS NOT NULL
)
SELECT 'customer' AS dimension, CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT sale_customer_id) AS BIGINT) AS distinct_keys
FROM sales WHERE sale_customer_id NOT IN (SELECT sale_customer_id FROM sales_raw WHERE sale_customer_id IS NOT NULL)
UNION ALL
SELECT 'seller' AS dimension, CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT sale_seller_id) AS BIGINT) AS distinct_keys
FROM sales WHERE sale_seller_id NOT IN (SELECT sale_seller_id FROM sales_raw WHERE sale_seller_id IS NOT NULL)
UNION ALL
SELECT 'product' AS dimension, CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT sale_product_id) AS BIGINT) AS distinct_keys
FROM sales WHERE sale_product_id NOT IN (SELECT sale_product_id FROM sales_raw WHERE sale_product_id IS NOT NULL)
UNION ALL
SELECT 'store' AS dimension, CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT store_name) AS BIGINT) AS distinct_keys
FROM sales WHERE store_name NOT IN (SELECT store_name FROM sales_raw WHERE store_name IS NOT NULL)
UNION ALL
SELECT 'supplier' AS dimension, CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT supplier_name) AS BIGINT) AS distinct_keys
FROM sales WHERE supplier_name NOT IN (SELECT supplier_name FROM sales_raw WHERE supplier_name IS NOT NULL)
UNION ALL
SELECT 'date' AS dimension, CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT sale_date) AS BIGINT) AS distinct_keys
FROM sales WHERE sale_date NOT IN (SELECT sale_date FROM sales_raw WHERE sale_date IS NOT NULL)
