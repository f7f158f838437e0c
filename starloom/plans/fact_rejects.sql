-- fact_rejects: raw rows that are not sales, with the first missing key.
SELECT *, CASE WHEN sale_date IS NULL THEN 'missing_date' WHEN sale_customer_id IS NULL THEN 'missing_customer' WHEN sale_seller_id IS NULL THEN 'missing_seller' WHEN sale_product_id IS NULL THEN 'missing_product' WHEN store_name IS NULL THEN 'missing_store' WHEN supplier_name IS NULL THEN 'missing_supplier' END AS reason
FROM sales_raw
WHERE NOT (sale_date IS NOT NULL AND sale_customer_id IS NOT NULL AND sale_seller_id IS NOT NULL AND sale_product_id IS NOT NULL AND store_name IS NOT NULL AND supplier_name IS NOT NULL)
