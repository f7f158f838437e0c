-- mart_avg_order: average order value per customer.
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
),
sales AS (
    SELECT * FROM sales_raw
    WHERE sale_date IS NOT NULL AND sale_customer_id IS NOT NULL AND sale_seller_id IS NOT NULL AND sale_product_id IS NOT NULL AND store_name IS NOT NULL AND supplier_name IS NOT NULL
)
SELECT c.customer_id, c.first_name, c.last_name,
       CASE WHEN CAST(count(*) AS DOUBLE) <> 0 THEN CAST(sum(s.sale_total_price) AS DOUBLE) / CAST(count(*) AS DOUBLE) END AS avg_order_value
FROM sales s JOIN customer c ON s.sale_customer_id = c.customer_id
GROUP BY c.customer_id, c.first_name, c.last_name
