-- dim_seller: type-1 seller dimension.
-- DuckDB over the table views; the member tie-break (greatest sale_date, then
-- the attributes in order) and the key numbering are the library's own.
WITH seller AS (
    SELECT row_number() OVER (ORDER BY substr(md5(CAST(sale_seller_id AS VARCHAR)), 1, 3), sale_seller_id) AS seller_sk,
           CAST(sale_seller_id AS BIGINT) AS seller_id,
           seller_first_name AS first_name,
           seller_last_name AS last_name,
           seller_email AS email,
           seller_country AS country,
           seller_postal_code AS postal_code
    FROM (SELECT *, row_number() OVER (PARTITION BY sale_seller_id ORDER BY sale_date DESC NULLS LAST, seller_first_name ASC NULLS LAST, seller_last_name ASC NULLS LAST, seller_email ASC NULLS LAST, seller_country ASC NULLS LAST, seller_postal_code ASC NULLS LAST) AS rn
          FROM sales_raw WHERE sale_seller_id IS NOT NULL) AS ranked
    WHERE rn = 1
)
SELECT seller_sk, seller_id, first_name, last_name, email, country, postal_code FROM seller
