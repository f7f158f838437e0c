-- check_not_null: NULL counts of the raw columns feeding required star columns.
SELECT 'sale_date' AS column_name, CAST(count(*) FILTER (WHERE sale_date IS NULL) AS BIGINT) AS violations FROM sales_raw
UNION ALL
SELECT 'sale_customer_id' AS column_name, CAST(count(*) FILTER (WHERE sale_customer_id IS NULL) AS BIGINT) AS violations FROM sales_raw
UNION ALL
SELECT 'sale_seller_id' AS column_name, CAST(count(*) FILTER (WHERE sale_seller_id IS NULL) AS BIGINT) AS violations FROM sales_raw
UNION ALL
SELECT 'sale_product_id' AS column_name, CAST(count(*) FILTER (WHERE sale_product_id IS NULL) AS BIGINT) AS violations FROM sales_raw
UNION ALL
SELECT 'store_name' AS column_name, CAST(count(*) FILTER (WHERE store_name IS NULL) AS BIGINT) AS violations FROM sales_raw
UNION ALL
SELECT 'supplier_name' AS column_name, CAST(count(*) FILTER (WHERE supplier_name IS NULL) AS BIGINT) AS violations FROM sales_raw
UNION ALL
SELECT 'sale_quantity' AS column_name, CAST(count(*) FILTER (WHERE sale_quantity IS NULL) AS BIGINT) AS violations FROM sales_raw
UNION ALL
SELECT 'sale_total_price' AS column_name, CAST(count(*) FILTER (WHERE sale_total_price IS NULL) AS BIGINT) AS violations FROM sales_raw
UNION ALL
SELECT 'customer_first_name' AS column_name, CAST(count(*) FILTER (WHERE customer_first_name IS NULL) AS BIGINT) AS violations FROM sales_raw
UNION ALL
SELECT 'customer_last_name' AS column_name, CAST(count(*) FILTER (WHERE customer_last_name IS NULL) AS BIGINT) AS violations FROM sales_raw
UNION ALL
SELECT 'seller_first_name' AS column_name, CAST(count(*) FILTER (WHERE seller_first_name IS NULL) AS BIGINT) AS violations FROM sales_raw
UNION ALL
SELECT 'seller_last_name' AS column_name, CAST(count(*) FILTER (WHERE seller_last_name IS NULL) AS BIGINT) AS violations FROM sales_raw
UNION ALL
SELECT 'product_name' AS column_name, CAST(count(*) FILTER (WHERE product_name IS NULL) AS BIGINT) AS violations FROM sales_raw
