-- members_to_refresh: existing members the later batch must overwrite.
SELECT 'customer' AS dimension, CAST(b.k AS VARCHAR) AS business_key, b.latest_before,
       greatest(coalesce(b.latest_before, a.latest_batch), a.latest_batch) AS latest_after
FROM (SELECT sale_customer_id AS k, max(sale_date) AS latest_before FROM sales_raw WHERE sale_customer_id IS NOT NULL GROUP BY 1) AS b
JOIN (SELECT sale_customer_id AS k, max(sale_date) AS latest_batch FROM sales_raw_delta
      WHERE sale_customer_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY 1) AS a ON a.k = b.k
WHERE b.latest_before IS NULL OR a.latest_batch >= b.latest_before
UNION ALL
SELECT 'seller' AS dimension, CAST(b.k AS VARCHAR) AS business_key, b.latest_before,
       greatest(coalesce(b.latest_before, a.latest_batch), a.latest_batch) AS latest_after
FROM (SELECT sale_seller_id AS k, max(sale_date) AS latest_before FROM sales_raw WHERE sale_seller_id IS NOT NULL GROUP BY 1) AS b
JOIN (SELECT sale_seller_id AS k, max(sale_date) AS latest_batch FROM sales_raw_delta
      WHERE sale_seller_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY 1) AS a ON a.k = b.k
WHERE b.latest_before IS NULL OR a.latest_batch >= b.latest_before
UNION ALL
SELECT 'product' AS dimension, CAST(b.k AS VARCHAR) AS business_key, b.latest_before,
       greatest(coalesce(b.latest_before, a.latest_batch), a.latest_batch) AS latest_after
FROM (SELECT sale_product_id AS k, max(sale_date) AS latest_before FROM sales_raw WHERE sale_product_id IS NOT NULL GROUP BY 1) AS b
JOIN (SELECT sale_product_id AS k, max(sale_date) AS latest_batch FROM sales_raw_delta
      WHERE sale_product_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY 1) AS a ON a.k = b.k
WHERE b.latest_before IS NULL OR a.latest_batch >= b.latest_before
UNION ALL
SELECT 'store' AS dimension, CAST(b.k AS VARCHAR) AS business_key, b.latest_before,
       greatest(coalesce(b.latest_before, a.latest_batch), a.latest_batch) AS latest_after
FROM (SELECT store_name AS k, max(sale_date) AS latest_before FROM sales_raw WHERE store_name IS NOT NULL GROUP BY 1) AS b
JOIN (SELECT store_name AS k, max(sale_date) AS latest_batch FROM sales_raw_delta
      WHERE store_name IS NOT NULL AND sale_date IS NOT NULL GROUP BY 1) AS a ON a.k = b.k
WHERE b.latest_before IS NULL OR a.latest_batch >= b.latest_before
UNION ALL
SELECT 'supplier' AS dimension, CAST(b.k AS VARCHAR) AS business_key, b.latest_before,
       greatest(coalesce(b.latest_before, a.latest_batch), a.latest_batch) AS latest_after
FROM (SELECT supplier_name AS k, max(sale_date) AS latest_before FROM sales_raw WHERE supplier_name IS NOT NULL GROUP BY 1) AS b
JOIN (SELECT supplier_name AS k, max(sale_date) AS latest_batch FROM sales_raw_delta
      WHERE supplier_name IS NOT NULL AND sale_date IS NOT NULL GROUP BY 1) AS a ON a.k = b.k
WHERE b.latest_before IS NULL OR a.latest_batch >= b.latest_before
