-- merge_new_members: customers first seen in the later batch, numbered after the existing maximum.
WITH existing AS (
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
),
incoming AS (
    SELECT CAST(sale_customer_id AS BIGINT) AS customer_id,
           customer_first_name AS first_name,
           customer_last_name AS last_name,
           customer_age AS age,
           customer_email AS email,
           customer_country AS country,
           customer_postal_code AS postal_code
    FROM (SELECT *, row_number() OVER (PARTITION BY sale_customer_id ORDER BY sale_date DESC NULLS LAST, customer_first_name ASC NULLS LAST, customer_last_name ASC NULLS LAST, customer_age ASC NULLS LAST, customer_email ASC NULLS LAST, customer_country ASC NULLS LAST, customer_postal_code ASC NULLS LAST) AS rn
          FROM sales_raw_delta WHERE sale_customer_id IS NOT NULL) AS ranked
    WHERE rn = 1
)
SELECT customer_id, customer_sk, first_name, last_name, age, email, country, postal_code FROM (
    SELECT *, (SELECT coalesce(max(customer_sk), 0) FROM existing)
              + row_number() OVER (ORDER BY substr(md5(CAST(customer_id AS VARCHAR)), 1, 3), customer_id) AS customer_sk
    FROM incoming WHERE customer_id NOT IN (SELECT customer_id FROM existing)
) AS fresh
