-- mart_sales_by_location: revenue, units and share per store country and city.
-- Members are picked with the library's tie-break.
WITH store AS (
    SELECT CAST(store_name AS VARCHAR) AS name,
           store_location AS location,
           store_city AS city,
           store_state AS state,
           store_country AS country,
           store_phone AS phone,
           store_email AS email
    FROM (SELECT *, row_number() OVER (PARTITION BY store_name ORDER BY sale_date DESC NULLS LAST, store_location ASC NULLS LAST, store_city ASC NULLS LAST, store_state ASC NULLS LAST, store_country ASC NULLS LAST, store_phone ASC NULLS LAST, store_email ASC NULLS LAST) AS rn
          FROM sales_raw WHERE store_name IS NOT NULL) AS ranked
    WHERE rn = 1
),
sales AS (
    SELECT * FROM sales_raw
    WHERE sale_date IS NOT NULL AND sale_customer_id IS NOT NULL AND sale_seller_id IS NOT NULL AND sale_product_id IS NOT NULL AND store_name IS NOT NULL AND supplier_name IS NOT NULL
)
SELECT st.country, st.city, CAST(sum(s.sale_total_price) AS DECIMAL(22,2)) AS revenue, CAST(sum(s.sale_quantity) AS BIGINT) AS quantity,
       CASE WHEN CAST((SELECT sum(sale_total_price) FROM sales) AS DOUBLE) <> 0 THEN CAST(sum(s.sale_total_price) AS DOUBLE) / CAST((SELECT sum(sale_total_price) FROM sales) AS DOUBLE) END AS share
FROM sales s JOIN store st ON s.store_name = st.name
GROUP BY st.country, st.city
