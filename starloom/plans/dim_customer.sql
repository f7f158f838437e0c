-- dim_customer: type-1 customer dimension.
-- DuckDB over the table views; the member tie-break (greatest sale_date, then
-- the attributes in order) and the key numbering are the library's own.
WITH customer AS (
    SELECT row_number() OVER (ORDER BY substr(md5(CAST(sale_customer_id AS VARCHAR)), 1, 3), sale_customer_id) AS customer_sk,
           CAST(sale_customer_id AS BIGINT) AS customer_id,
           customer_first_name AS first_name,
           customer_last_name AS last_name,
           customer_age AS age,
           customer_email AS email,
           customer_country AS country,
           customer_postal_code AS postal_code
    FROM (SELECT *, row_number() OVER (PARTITION BY sale_customer_id ORDER BY sale_date DESC NULLS LAST, customer_first_name ASC NULLS LAST, customer_last_name ASC NULLS LAST, customer_age ASC NULLS LAST, customer_email ASC NULLS LAST, customer_country ASC NULLS LAST, customer_postal_code ASC NULLS LAST) AS rn
          FROM sales_raw WHERE sale_customer_id IS NOT NULL) AS ranked
    WHERE rn = 1
)
SELECT customer_sk, customer_id, first_name, last_name, age, email, country, postal_code FROM customer
