-- surrogate_keys: dense numbering of the distinct customer ids, 1..N.

SELECT customer_id, row_number() OVER (ORDER BY substr(md5(CAST(customer_id AS VARCHAR)), 1, 3), customer_id) AS customer_sk
FROM (SELECT DISTINCT sale_customer_id AS customer_id FROM sales_raw
      WHERE sale_customer_id IS NOT NULL) AS keys
