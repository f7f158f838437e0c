-- raw_profile: exact profile of every raw column.
SELECT 'id' AS column_name, 'int' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS nulls, CAST(count(DISTINCT id) AS BIGINT) AS distinct_values, CAST(min(id) AS VARCHAR) AS min_value, CAST(max(id) AS VARCHAR) AS max_value FROM sales_raw
UNION ALL
SELECT 'customer_first_name' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE customer_first_name IS NULL) AS BIGINT) AS nulls, CAST(count(DISTINCT customer_first_name) AS BIGINT) AS distinct_values, CAST(min(customer_first_name) AS VARCHAR) AS min_value, CAST(max(customer_first_name) AS VARCHAR) AS max_value FROM sales_raw
UNION ALL
SELECT 'customer_last_name' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE customer_last_name IS NULL) AS BIGINT) AS nulls, CAST(count(DISTINCT customer_last_name) AS BIGINT) AS distinct_values, CAST(min(customer_last_name) AS VARCHAR) AS min_value, CAST(max(customer_last_name) AS VARCHAR) AS max_value FROM sales_raw
UNION ALL
SELECT 'customer_age' AS column_name, 'int' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE customer_age IS NULL) AS BIGINT) AS nulls, CAST(count(DISTINCT customer_age) AS BIGINT) AS distinct_values, CAST(min(customer_age) AS VARCHAR) AS min_value, CAST(max(customer_age) AS VARCHAR) AS max_value FROM sales_raw
UNION ALL
SELECT 'customer_email' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE customer_email IS NULL) AS BIGINT) AS nulls, CAST(count(DISTINCT customer_email) AS BIGINT) AS distinct_values, CAST(min(customer_email) AS VARCHAR) AS min_value, CAST(max(customer_email) AS VARCHAR) AS max_value FROM sales_raw
UNION ALL
SELECT 'customer_country' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE customer_country IS NULL) AS BIGINT) AS nulls, CAST(count(DISTINCT customer_country) AS BIGINT) AS distinct_values, CAST(min(customer_country) AS VARCHAR) AS min_value, CAST(max(customer_country) AS VARCHAR) AS max_value FROM sales_raw
UNION ALL
SELECT 'customer_postal_code' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE customer_postal_code IS NULL) AS BIGINT) AS nulls, CAST(count(DISTINCT customer_postal_code) AS BIGINT) AS distinct_values, CAST(min(customer_postal_code) AS VARCHAR) AS min_value, CAST(max(customer_postal_code) AS VARCHAR) AS max_value FROM sales_raw
UNION ALL
SELECT 'customer_pet_type' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE customer_pet_type IS NULL) AS BIGINT) AS nulls, CAST(count(DISTINCT customer_pet_type) AS BIGINT) AS distinct_values, CAST(min(customer_pet_type) AS VARCHAR) AS min_value, CAST(max(customer_pet_type) AS VARCHAR) AS max_value FROM sales_raw
UNION ALL
SELECT 'customer_pet_name' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE customer_pet_name IS NULL) AS BIGINT) AS nulls, CAST(count(DISTINCT customer_pet_name) AS BIGINT) AS distinct_values, CAST(min(customer_pet_name) AS VARCHAR) AS min_value, CAST(max(customer_pet_name) AS VARCHAR) AS max_value FROM sales_raw
UNION ALL
SELECT 'customer_pet_breed' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE customer_pet_breed IS NULL) AS BIGINT) AS nulls, CAST(count(DISTINCT customer_pet_breed) AS BIGINT) AS distinct_values, CAST(min(customer_pet_breed) AS VARCHAR) AS min_value, CAST(max(customer_pet_breed) AS VARCHAR) AS max_value FROM sales_raw
UNION ALL
SELECT 'seller_first_name' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE seller_first_name IS NULL) AS BIGINT) AS nulls, CAST(count(DISTINCT seller_first_name) AS BIGINT) AS distinct_values, CAST(min(seller_first_name) AS VARCHAR) AS min_value, CAST(max(seller_first_name) AS VARCHAR) AS max_value FROM sales_raw
UNION ALL
SELECT 'seller_last_name' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE seller_last_name IS NULL) AS BIGINT) AS nulls, CAST(count(DISTINCT seller_last_name) AS BIGINT) AS distinct_values, CAST(min(seller_last_name) AS VARCHAR) AS min_value, CAST(max(seller_last_name) AS VARCHAR) AS max_value FROM sales_raw
UNION ALL
SELECT 'seller_email' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE seller_email IS NULL) AS BIGINT) AS nulls, CAST(count(DISTINCT seller_email) AS BIGINT) AS distinct_values, CAST(min(seller_email) AS VARCHAR) AS min_value, CAST(max(seller_email) AS VARCHAR) AS max_value FROM sales_raw
UNION ALL
SELECT 'seller_country' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE seller_country IS NULL) AS BIGINT) AS nulls, CAST(count(DISTINCT seller_country) AS BIGINT) AS distinct_values, CAST(min(seller_country) AS VARCHAR) AS min_value, CAST(max(seller_country) AS VARCHAR) AS max_value FROM sales_raw
UNION ALL
SELECT 'seller_postal_code' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE seller_postal_code IS NULL) AS BIGINT) AS nulls, CAST(count(DISTINCT seller_postal_code) AS BIGINT) AS distinct_values, CAST(min(seller_postal_code) AS VARCHAR) AS min_value, CAST(max(seller_postal_code) AS VARCHAR) AS max_value FROM sales_raw
UNION ALL
SELECT 'product_name' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE product_name IS NULL) AS BIGINT) AS nulls, CAST(count(DISTINCT product_name) AS BIGINT) AS distinct_values, CAST(min(product_name) AS VARCHAR) AS min_value, CAST(max(product_name) AS VARCHAR) AS max_value FROM sales_raw
UNION ALL
SELECT 'product_category' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE product_category IS NULL) AS BIGINT) AS nulls, CAST(count(DISTINCT product_category) AS BIGINT) AS distinct_values, CAST(min(product_category) AS VARCHAR) AS min_value, CAST(max(product_category) AS VARCHAR) AS max_value FROM sales_raw
UNION ALL
SELECT 'product_price' AS column_name, 'decimal(10,2)' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE product_price IS NULL) AS BIGINT) AS nulls, CAST(count(DISTINCT product_price) AS BIGINT) AS distinct_values, CAST(min(product_price) AS VARCHAR) AS min_value, CAST(max(product_price) AS VARCHAR) AS max_value FROM sales_raw
UNION ALL
SELECT 'product_quantity' AS column_name, 'int' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE product_quantity IS NULL) AS BIGINT) AS nulls, CAST(count(DISTINCT product_quantity) AS BIGINT) AS distinct_values, CAST(min(product_quantity) AS VARCHAR) AS min_value, CAST(max(product_quantity) AS VARCHAR) AS max_value FROM sales_raw
UNION ALL
SELECT 'sale_date' AS column_name, 'date' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE sale_date IS NULL) AS BIGINT) AS nulls, CAST(count(DISTINCT sale_date) AS BIGINT) AS distinct_values, strftime(min(sale_date), '%Y-%m-%d') AS min_value, strftime(max(sale_date), '%Y-%m-%d') AS max_value FROM sales_raw
UNION ALL
SELECT 'sale_customer_id' AS column_name, 'bigint' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE sale_customer_id IS NULL) AS BIGINT) AS nulls, CAST(count(DISTINCT sale_customer_id) AS BIGINT) AS distinct_values, CAST(min(sale_customer_id) AS VARCHAR) AS min_value, CAST(max(sale_customer_id) AS VARCHAR) AS max_value FROM sales_raw
UNION ALL
SELECT 'sale_seller_id' AS column_name, 'bigint' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE sale_seller_id IS NULL) AS BIGINT) AS nulls, CAST(count(DISTINCT sale_seller_id) AS BIGINT) AS distinct_values, CAST(min(sale_seller_id) AS VARCHAR) AS min_value, CAST(max(sale_seller_id) AS VARCHAR) AS max_value FROM sales_raw
UNION ALL
SELECT 'sale_product_id' AS column_name, 'bigint' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE sale_product_id IS NULL) AS BIGINT) AS nulls, CAST(count(DISTINCT sale_product_id) AS BIGINT) AS distinct_values, CAST(min(sale_product_id) AS VARCHAR) AS min_value, CAST(max(sale_product_id) AS VARCHAR) AS max_value FROM sales_raw
UNION ALL
SELECT 'sale_quantity' AS column_name, 'int' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE sale_quantity IS NULL) AS BIGINT) AS nulls, CAST(count(DISTINCT sale_quantity) AS BIGINT) AS distinct_values, CAST(min(sale_quantity) AS VARCHAR) AS min_value, CAST(max(sale_quantity) AS VARCHAR) AS max_value FROM sales_raw
UNION ALL
SELECT 'sale_total_price' AS column_name, 'decimal(10,2)' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE sale_total_price IS NULL) AS BIGINT) AS nulls, CAST(count(DISTINCT sale_total_price) AS BIGINT) AS distinct_values, CAST(min(sale_total_price) AS VARCHAR) AS min_value, CAST(max(sale_total_price) AS VARCHAR) AS max_value FROM sales_raw
UNION ALL
SELECT 'store_name' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE store_name IS NULL) AS BIGINT) AS nulls, CAST(count(DISTINCT store_name) AS BIGINT) AS distinct_values, CAST(min(store_name) AS VARCHAR) AS min_value, CAST(max(store_name) AS VARCHAR) AS max_value FROM sales_raw
UNION ALL
SELECT 'store_location' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE store_location IS NULL) AS BIGINT) AS nulls, CAST(count(DISTINCT store_location) AS BIGINT) AS distinct_values, CAST(min(store_location) AS VARCHAR) AS min_value, CAST(max(store_location) AS VARCHAR) AS max_value FROM sales_raw
UNION ALL
SELECT 'store_city' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE store_city IS NULL) AS BIGINT) AS nulls, CAST(count(DISTINCT store_city) AS BIGINT) AS distinct_values, CAST(min(store_city) AS VARCHAR) AS min_value, CAST(max(store_city) AS VARCHAR) AS max_value FROM sales_raw
UNION ALL
SELECT 'store_state' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE store_state IS NULL) AS BIGINT) AS nulls, CAST(count(DISTINCT store_state) AS BIGINT) AS distinct_values, CAST(min(store_state) AS VARCHAR) AS min_value, CAST(max(store_state) AS VARCHAR) AS max_value FROM sales_raw
UNION ALL
SELECT 'store_country' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE store_country IS NULL) AS BIGINT) AS nulls, CAST(count(DISTINCT store_country) AS BIGINT) AS distinct_values, CAST(min(store_country) AS VARCHAR) AS min_value, CAST(max(store_country) AS VARCHAR) AS max_value FROM sales_raw
UNION ALL
SELECT 'store_phone' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE store_phone IS NULL) AS BIGINT) AS nulls, CAST(count(DISTINCT store_phone) AS BIGINT) AS distinct_values, CAST(min(store_phone) AS VARCHAR) AS min_value, CAST(max(store_phone) AS VARCHAR) AS max_value FROM sales_raw
UNION ALL
SELECT 'store_email' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE store_email IS NULL) AS BIGINT) AS nulls, CAST(count(DISTINCT store_email) AS BIGINT) AS distinct_values, CAST(min(store_email) AS VARCHAR) AS min_value, CAST(max(store_email) AS VARCHAR) AS max_value FROM sales_raw
UNION ALL
SELECT 'pet_category' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE pet_category IS NULL) AS BIGINT) AS nulls, CAST(count(DISTINCT pet_category) AS BIGINT) AS distinct_values, CAST(min(pet_category) AS VARCHAR) AS min_value, CAST(max(pet_category) AS VARCHAR) AS max_value FROM sales_raw
UNION ALL
SELECT 'product_weight' AS column_name, 'decimal(10,2)' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE product_weight IS NULL) AS BIGINT) AS nulls, CAST(count(DISTINCT product_weight) AS BIGINT) AS distinct_values, CAST(min(product_weight) AS VARCHAR) AS min_value, CAST(max(product_weight) AS VARCHAR) AS max_value FROM sales_raw
UNION ALL
SELECT 'product_color' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE product_color IS NULL) AS BIGINT) AS nulls, CAST(count(DISTINCT product_color) AS BIGINT) AS distinct_values, CAST(min(product_color) AS VARCHAR) AS min_value, CAST(max(product_color) AS VARCHAR) AS max_value FROM sales_raw
UNION ALL
SELECT 'product_size' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE product_size IS NULL) AS BIGINT) AS nulls, CAST(count(DISTINCT product_size) AS BIGINT) AS distinct_values, CAST(min(product_size) AS VARCHAR) AS min_value, CAST(max(product_size) AS VARCHAR) AS max_value FROM sales_raw
UNION ALL
SELECT 'product_brand' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE product_brand IS NULL) AS BIGINT) AS nulls, CAST(count(DISTINCT product_brand) AS BIGINT) AS distinct_values, CAST(min(product_brand) AS VARCHAR) AS min_value, CAST(max(product_brand) AS VARCHAR) AS max_value FROM sales_raw
UNION ALL
SELECT 'product_material' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE product_material IS NULL) AS BIGINT) AS nulls, CAST(count(DISTINCT product_material) AS BIGINT) AS distinct_values, CAST(min(product_material) AS VARCHAR) AS min_value, CAST(max(product_material) AS VARCHAR) AS max_value FROM sales_raw
UNION ALL
SELECT 'product_description' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE product_description IS NULL) AS BIGINT) AS nulls, CAST(count(DISTINCT product_description) AS BIGINT) AS distinct_values, CAST(min(product_description) AS VARCHAR) AS min_value, CAST(max(product_description) AS VARCHAR) AS max_value FROM sales_raw
UNION ALL
SELECT 'product_rating' AS column_name, 'decimal(3,1)' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE product_rating IS NULL) AS BIGINT) AS nulls, CAST(count(DISTINCT product_rating) AS BIGINT) AS distinct_values, CAST(min(product_rating) AS VARCHAR) AS min_value, CAST(max(product_rating) AS VARCHAR) AS max_value FROM sales_raw
UNION ALL
SELECT 'product_reviews' AS column_name, 'int' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE product_reviews IS NULL) AS BIGINT) AS nulls, CAST(count(DISTINCT product_reviews) AS BIGINT) AS distinct_values, CAST(min(product_reviews) AS VARCHAR) AS min_value, CAST(max(product_reviews) AS VARCHAR) AS max_value FROM sales_raw
UNION ALL
SELECT 'product_release_date' AS column_name, 'date' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE product_release_date IS NULL) AS BIGINT) AS nulls, CAST(count(DISTINCT product_release_date) AS BIGINT) AS distinct_values, strftime(min(product_release_date), '%Y-%m-%d') AS min_value, strftime(max(product_release_date), '%Y-%m-%d') AS max_value FROM sales_raw
UNION ALL
SELECT 'product_expiry_date' AS column_name, 'date' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE product_expiry_date IS NULL) AS BIGINT) AS nulls, CAST(count(DISTINCT product_expiry_date) AS BIGINT) AS distinct_values, strftime(min(product_expiry_date), '%Y-%m-%d') AS min_value, strftime(max(product_expiry_date), '%Y-%m-%d') AS max_value FROM sales_raw
UNION ALL
SELECT 'supplier_name' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE supplier_name IS NULL) AS BIGINT) AS nulls, CAST(count(DISTINCT supplier_name) AS BIGINT) AS distinct_values, CAST(min(supplier_name) AS VARCHAR) AS min_value, CAST(max(supplier_name) AS VARCHAR) AS max_value FROM sales_raw
UNION ALL
SELECT 'supplier_contact' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE supplier_contact IS NULL) AS BIGINT) AS nulls, CAST(count(DISTINCT supplier_contact) AS BIGINT) AS distinct_values, CAST(min(supplier_contact) AS VARCHAR) AS min_value, CAST(max(supplier_contact) AS VARCHAR) AS max_value FROM sales_raw
UNION ALL
SELECT 'supplier_email' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE supplier_email IS NULL) AS BIGINT) AS nulls, CAST(count(DISTINCT supplier_email) AS BIGINT) AS distinct_values, CAST(min(supplier_email) AS VARCHAR) AS min_value, CAST(max(supplier_email) AS VARCHAR) AS max_value FROM sales_raw
UNION ALL
SELECT 'supplier_phone' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE supplier_phone IS NULL) AS BIGINT) AS nulls, CAST(count(DISTINCT supplier_phone) AS BIGINT) AS distinct_values, CAST(min(supplier_phone) AS VARCHAR) AS min_value, CAST(max(supplier_phone) AS VARCHAR) AS max_value FROM sales_raw
UNION ALL
SELECT 'supplier_address' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE supplier_address IS NULL) AS BIGINT) AS nulls, CAST(count(DISTINCT supplier_address) AS BIGINT) AS distinct_values, CAST(min(supplier_address) AS VARCHAR) AS min_value, CAST(max(supplier_address) AS VARCHAR) AS max_value FROM sales_raw
UNION ALL
SELECT 'supplier_city' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE supplier_city IS NULL) AS BIGINT) AS nulls, CAST(count(DISTINCT supplier_city) AS BIGINT) AS distinct_values, CAST(min(supplier_city) AS VARCHAR) AS min_value, CAST(max(supplier_city) AS VARCHAR) AS max_value FROM sales_raw
UNION ALL
SELECT 'supplier_country' AS column_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE supplier_country IS NULL) AS BIGINT) AS nulls, CAST(count(DISTINCT supplier_country) AS BIGINT) AS distinct_values, CAST(min(supplier_country) AS VARCHAR) AS min_value, CAST(max(supplier_country) AS VARCHAR) AS max_value FROM sales_raw
