-- mart_category_revenue: revenue per product category.
-- Members are picked with the library's tie-break.
WITH product AS (
    SELECT CAST(sale_product_id AS BIGINT) AS product_id,
           product_name AS name,
           product_category AS category,
           product_weight AS weight,
           product_color AS color,
           product_size AS size,
           product_brand AS brand,
           product_material AS material,
           product_description AS description,
           product_rating AS rating,
           product_reviews AS reviews,
           product_release_date AS release_date,
           product_expiry_date AS expiry_date,
           product_price AS unit_price
    FROM (SELECT *, row_number() OVER (PARTITION BY sale_product_id ORDER BY sale_date DESC NULLS LAST, product_name ASC NULLS LAST, product_category ASC NULLS LAST, product_weight ASC NULLS LAST, product_color ASC NULLS LAST, product_size ASC NULLS LAST, product_brand ASC NULLS LAST, product_material ASC NULLS LAST, product_rating ASC NULLS LAST, product_reviews ASC NULLS LAST, product_release_date ASC NULLS LAST, product_expiry_date ASC NULLS LAST, product_price ASC NULLS LAST, product_description ASC NULLS LAST) AS rn
          FROM sales_raw WHERE sale_product_id IS NOT NULL) AS ranked
    WHERE rn = 1
),
sales AS (
    SELECT * FROM sales_raw
    WHERE sale_date IS NOT NULL AND sale_customer_id IS NOT NULL AND sale_seller_id IS NOT NULL AND sale_product_id IS NOT NULL AND store_name IS NOT NULL AND supplier_name IS NOT NULL
)
SELECT p.category, CAST(sum(s.sale_total_price) AS DECIMAL(22,2)) AS total_revenue
FROM sales s JOIN product p ON s.sale_product_id = p.product_id
GROUP BY p.category
