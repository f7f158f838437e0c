-- dimension_stability: members with changing values, and with several values on their latest date.
WITH cells AS (
    SELECT 'customer' AS dimension, 'customer_first_name' AS attribute, CAST(sale_customer_id AS VARCHAR) AS member, CAST(customer_first_name AS VARCHAR) AS value, sale_date FROM sales_raw
    UNION ALL
    SELECT 'customer' AS dimension, 'customer_last_name' AS attribute, CAST(sale_customer_id AS VARCHAR) AS member, CAST(customer_last_name AS VARCHAR) AS value, sale_date FROM sales_raw
    UNION ALL
    SELECT 'customer' AS dimension, 'customer_age' AS attribute, CAST(sale_customer_id AS VARCHAR) AS member, CAST(customer_age AS VARCHAR) AS value, sale_date FROM sales_raw
    UNION ALL
    SELECT 'customer' AS dimension, 'customer_email' AS attribute, CAST(sale_customer_id AS VARCHAR) AS member, CAST(customer_email AS VARCHAR) AS value, sale_date FROM sales_raw
    UNION ALL
    SELECT 'customer' AS dimension, 'customer_country' AS attribute, CAST(sale_customer_id AS VARCHAR) AS member, CAST(customer_country AS VARCHAR) AS value, sale_date FROM sales_raw
    UNION ALL
    SELECT 'customer' AS dimension, 'customer_postal_code' AS attribute, CAST(sale_customer_id AS VARCHAR) AS member, CAST(customer_postal_code AS VARCHAR) AS value, sale_date FROM sales_raw
    UNION ALL
    SELECT 'seller' AS dimension, 'seller_first_name' AS attribute, CAST(sale_seller_id AS VARCHAR) AS member, CAST(seller_first_name AS VARCHAR) AS value, sale_date FROM sales_raw
    UNION ALL
    SELECT 'seller' AS dimension, 'seller_last_name' AS attribute, CAST(sale_seller_id AS VARCHAR) AS member, CAST(seller_last_name AS VARCHAR) AS value, sale_date FROM sales_raw
    UNION ALL
    SELECT 'seller' AS dimension, 'seller_email' AS attribute, CAST(sale_seller_id AS VARCHAR) AS member, CAST(seller_email AS VARCHAR) AS value, sale_date FROM sales_raw
    UNION ALL
    SELECT 'seller' AS dimension, 'seller_country' AS attribute, CAST(sale_seller_id AS VARCHAR) AS member, CAST(seller_country AS VARCHAR) AS value, sale_date FROM sales_raw
    UNION ALL
    SELECT 'seller' AS dimension, 'seller_postal_code' AS attribute, CAST(sale_seller_id AS VARCHAR) AS member, CAST(seller_postal_code AS VARCHAR) AS value, sale_date FROM sales_raw
    UNION ALL
    SELECT 'product' AS dimension, 'product_name' AS attribute, CAST(sale_product_id AS VARCHAR) AS member, CAST(product_name AS VARCHAR) AS value, sale_date FROM sales_raw
    UNION ALL
    SELECT 'product' AS dimension, 'product_category' AS attribute, CAST(sale_product_id AS VARCHAR) AS member, CAST(product_category AS VARCHAR) AS value, sale_date FROM sales_raw
    UNION ALL
    SELECT 'product' AS dimension, 'product_weight' AS attribute, CAST(sale_product_id AS VARCHAR) AS member, CAST(product_weight AS VARCHAR) AS value, sale_date FROM sales_raw
    UNION ALL
    SELECT 'product' AS dimension, 'product_color' AS attribute, CAST(sale_product_id AS VARCHAR) AS member, CAST(product_color AS VARCHAR) AS value, sale_date FROM sales_raw
    UNION ALL
    SELECT 'product' AS dimension, 'product_size' AS attribute, CAST(sale_product_id AS VARCHAR) AS member, CAST(product_size AS VARCHAR) AS value, sale_date FROM sales_raw
    UNION ALL
    SELECT 'product' AS dimension, 'product_brand' AS attribute, CAST(sale_product_id AS VARCHAR) AS member, CAST(product_brand AS VARCHAR) AS value, sale_date FROM sales_raw
    UNION ALL
    SELECT 'product' AS dimension, 'product_material' AS attribute, CAST(sale_product_id AS VARCHAR) AS member, CAST(product_material AS VARCHAR) AS value, sale_date FROM sales_raw
    UNION ALL
    SELECT 'product' AS dimension, 'product_description' AS attribute, CAST(sale_product_id AS VARCHAR) AS member, CAST(product_description AS VARCHAR) AS value, sale_date FROM sales_raw
    UNION ALL
    SELECT 'product' AS dimension, 'product_rating' AS attribute, CAST(sale_product_id AS VARCHAR) AS member, CAST(product_rating AS VARCHAR) AS value, sale_date FROM sales_raw
    UNION ALL
    SELECT 'product' AS dimension, 'product_reviews' AS attribute, CAST(sale_product_id AS VARCHAR) AS member, CAST(product_reviews AS VARCHAR) AS value, sale_date FROM sales_raw
    UNION ALL
    SELECT 'product' AS dimension, 'product_release_date' AS attribute, CAST(sale_product_id AS VARCHAR) AS member, CAST(product_release_date AS VARCHAR) AS value, sale_date FROM sales_raw
    UNION ALL
    SELECT 'product' AS dimension, 'product_expiry_date' AS attribute, CAST(sale_product_id AS VARCHAR) AS member, CAST(product_expiry_date AS VARCHAR) AS value, sale_date FROM sales_raw
    UNION ALL
    SELECT 'product' AS dimension, 'product_price' AS attribute, CAST(sale_product_id AS VARCHAR) AS member, CAST(product_price AS VARCHAR) AS value, sale_date FROM sales_raw
    UNION ALL
    SELECT 'store' AS dimension, 'store_location' AS attribute, CAST(store_name AS VARCHAR) AS member, CAST(store_location AS VARCHAR) AS value, sale_date FROM sales_raw
    UNION ALL
    SELECT 'store' AS dimension, 'store_city' AS attribute, CAST(store_name AS VARCHAR) AS member, CAST(store_city AS VARCHAR) AS value, sale_date FROM sales_raw
    UNION ALL
    SELECT 'store' AS dimension, 'store_state' AS attribute, CAST(store_name AS VARCHAR) AS member, CAST(store_state AS VARCHAR) AS value, sale_date FROM sales_raw
    UNION ALL
    SELECT 'store' AS dimension, 'store_country' AS attribute, CAST(store_name AS VARCHAR) AS member, CAST(store_country AS VARCHAR) AS value, sale_date FROM sales_raw
    UNION ALL
    SELECT 'store' AS dimension, 'store_phone' AS attribute, CAST(store_name AS VARCHAR) AS member, CAST(store_phone AS VARCHAR) AS value, sale_date FROM sales_raw
    UNION ALL
    SELECT 'store' AS dimension, 'store_email' AS attribute, CAST(store_name AS VARCHAR) AS member, CAST(store_email AS VARCHAR) AS value, sale_date FROM sales_raw
    UNION ALL
    SELECT 'supplier' AS dimension, 'supplier_contact' AS attribute, CAST(supplier_name AS VARCHAR) AS member, CAST(supplier_contact AS VARCHAR) AS value, sale_date FROM sales_raw
    UNION ALL
    SELECT 'supplier' AS dimension, 'supplier_email' AS attribute, CAST(supplier_name AS VARCHAR) AS member, CAST(supplier_email AS VARCHAR) AS value, sale_date FROM sales_raw
    UNION ALL
    SELECT 'supplier' AS dimension, 'supplier_phone' AS attribute, CAST(supplier_name AS VARCHAR) AS member, CAST(supplier_phone AS VARCHAR) AS value, sale_date FROM sales_raw
    UNION ALL
    SELECT 'supplier' AS dimension, 'supplier_address' AS attribute, CAST(supplier_name AS VARCHAR) AS member, CAST(supplier_address AS VARCHAR) AS value, sale_date FROM sales_raw
    UNION ALL
    SELECT 'supplier' AS dimension, 'supplier_city' AS attribute, CAST(supplier_name AS VARCHAR) AS member, CAST(supplier_city AS VARCHAR) AS value, sale_date FROM sales_raw
    UNION ALL
    SELECT 'supplier' AS dimension, 'supplier_country' AS attribute, CAST(supplier_name AS VARCHAR) AS member, CAST(supplier_country AS VARCHAR) AS value, sale_date FROM sales_raw
), dated AS (
    SELECT *, sale_date IS NOT DISTINCT FROM max(sale_date) OVER (PARTITION BY dimension, attribute, member) AS latest
    FROM cells WHERE member IS NOT NULL
), members AS (
    SELECT dimension, attribute, count(DISTINCT value) AS n, count(DISTINCT value) FILTER (latest) AS latest
    FROM dated GROUP BY dimension, attribute, member
)
SELECT dimension, attribute, count(*), count(*) FILTER (n > 1), count(*) FILTER (latest > 1), max(n)
FROM members GROUP BY dimension, attribute
