-- mart_sales_by_supplier_country: revenue, units and share per supplier country.
-- Members are picked with the library's tie-break.
WITH supplier AS (
    SELECT CAST(supplier_name AS VARCHAR) AS name,
           supplier_contact AS contact,
           supplier_email AS email,
           supplier_phone AS phone,
           supplier_address AS address,
           supplier_city AS city,
           supplier_country AS country
    FROM (SELECT *, row_number() OVER (PARTITION BY supplier_name ORDER BY sale_date DESC NULLS LAST, supplier_contact ASC NULLS LAST, supplier_email ASC NULLS LAST, supplier_phone ASC NULLS LAST, supplier_address ASC NULLS LAST, supplier_city ASC NULLS LAST, supplier_country ASC NULLS LAST) AS rn
          FROM sales_raw WHERE supplier_name IS NOT NULL) AS ranked
    WHERE rn = 1
),
sales AS (
    SELECT * FROM sales_raw
    WHERE sale_date IS NOT NULL AND sale_customer_id IS NOT NULL AND sale_seller_id IS NOT NULL AND sale_product_id IS NOT NULL AND store_name IS NOT NULL AND supplier_name IS NOT NULL
)
SELECT su.country, CAST(sum(s.sale_total_price) AS DECIMAL(22,2)) AS revenue, CAST(sum(s.sale_quantity) AS BIGINT) AS quantity,
       CASE WHEN CAST((SELECT sum(sale_total_price) FROM sales) AS DOUBLE) <> 0 THEN CAST(sum(s.sale_total_price) AS DOUBLE) / CAST((SELECT sum(sale_total_price) FROM sales) AS DOUBLE) END AS share
FROM sales s JOIN supplier su ON s.supplier_name = su.name
GROUP BY su.country
