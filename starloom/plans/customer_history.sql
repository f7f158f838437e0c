-- customer_history: versions of customer attributes over both batches.
WITH stated AS (
    SELECT * FROM sales_raw UNION ALL SELECT * FROM sales_raw_delta
), days AS (
    SELECT sale_customer_id AS customer_id, sale_date, customer_first_name AS first_name,
           customer_last_name AS last_name, customer_age AS age, customer_email AS email,
           customer_country AS country, customer_postal_code AS postal_code
    FROM stated WHERE sale_customer_id IS NOT NULL AND sale_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sale_customer_id, sale_date
        ORDER BY first_name DESC NULLS LAST, last_name DESC NULLS LAST, age DESC NULLS LAST,
                 email DESC NULLS LAST, country DESC NULLS LAST, postal_code DESC NULLS LAST) = 1
), told AS (
    SELECT *, row(first_name, last_name, age, email, country, postal_code) AS state FROM days
), versions AS (
    SELECT * FROM told
    WINDOW w AS (PARTITION BY customer_id ORDER BY sale_date)
    QUALIFY row_number() OVER w = 1 OR state IS DISTINCT FROM lag(state) OVER w
), periods AS (
    SELECT *, lead(sale_date) OVER (PARTITION BY customer_id ORDER BY sale_date) - 1 AS valid_to FROM versions
)
SELECT customer_id, sale_date, valid_to, valid_to IS NULL, first_name, last_name, age, email, country, postal_code
FROM periods
