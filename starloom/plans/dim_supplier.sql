-- dim_supplier: type-1 supplier dimension.
-- DuckDB over the table views; the member tie-break (greatest sale_date, then
-- the attributes in order) and the key numbering are the library's own.
WITH supplier AS (
    SELECT row_number() OVER (ORDER BY substr(md5(CAST(supplier_name AS VARCHAR)), 1, 3), supplier_name) AS supplier_sk,
           CAST(supplier_name AS VARCHAR) AS name,
           supplier_contact AS contact,
           supplier_email AS email,
           supplier_phone AS phone,
           supplier_address AS address,
           supplier_city AS city,
           supplier_country AS country
    FROM (SELECT *, row_number() OVER (PARTITION BY supplier_name ORDER BY sale_date DESC NULLS LAST, supplier_contact ASC NULLS LAST, supplier_email ASC NULLS LAST, supplier_phone ASC NULLS LAST, supplier_address ASC NULLS LAST, supplier_city ASC NULLS LAST, supplier_country ASC NULLS LAST) AS rn
          FROM sales_raw WHERE supplier_name IS NOT NULL) AS ranked
    WHERE rn = 1
)
SELECT supplier_sk, name, contact, email, phone, address, city, country FROM supplier
