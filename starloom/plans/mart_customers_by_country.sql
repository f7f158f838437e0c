-- mart_customers_by_country: customer members per country with shares.
-- Members are picked with the library's tie-break.
WITH customer AS (
    SELECT CAST(sale_customer_id AS BIGINT) AS customer_id,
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
SELECT country, CAST(count(*) AS BIGINT) AS customer_count,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM customer) AS share
FROM customer GROUP BY country
