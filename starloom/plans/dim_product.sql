-- dim_product: type-1 product dimension.
-- DuckDB over the table views; the member tie-break (greatest sale_date, then
-- the attributes in order) and the key numbering are the library's own.
WITH product AS (
    SELECT row_number() OVER (ORDER BY substr(md5(CAST(sale_product_id AS VARCHAR)), 1, 3), sale_product_id) AS product_sk,
           CAST(sale_product_id AS BIGINT) AS product_id,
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
)
SELECT product_sk, product_id, name, category, weight, color, size, brand, material, description, rating, reviews, release_date, expiry_date, unit_price FROM product
