-- dim_store: type-1 store dimension.
-- DuckDB over the table views; the member tie-break (greatest sale_date, then
-- the attributes in order) and the key numbering are the library's own.
WITH store AS (
    SELECT row_number() OVER (ORDER BY substr(md5(CAST(store_name AS VARCHAR)), 1, 3), store_name) AS store_sk,
           CAST(store_name AS VARCHAR) AS name,
           store_location AS location,
           store_city AS city,
           store_state AS state,
           store_country AS country,
           store_phone AS phone,
           store_email AS email
    FROM (SELECT *, row_number() OVER (PARTITION BY store_name ORDER BY sale_date DESC NULLS LAST, store_location ASC NULLS LAST, store_city ASC NULLS LAST, store_state ASC NULLS LAST, store_country ASC NULLS LAST, store_phone ASC NULLS LAST, store_email ASC NULLS LAST) AS rn
          FROM sales_raw WHERE store_name IS NOT NULL) AS ranked
    WHERE rn = 1
)
SELECT store_sk, name, location, city, state, country, phone, email FROM store
