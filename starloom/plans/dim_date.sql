-- dim_date: calendar dimension over the distinct sale dates.
-- DuckDB over the table views; the member tie-break (greatest sale_date, then
-- the attributes in order) and the key numbering are the library's own.

WITH dates AS (SELECT DISTINCT sale_date FROM sales_raw WHERE sale_date IS NOT NULL)
SELECT row_number() OVER (ORDER BY substr(md5(CAST(sale_date AS VARCHAR)), 1, 3), sale_date) AS date_sk,
       sale_date,
       CAST(year(sale_date) AS INTEGER) AS year,
       CAST(quarter(sale_date) AS INTEGER) AS quarter,
       CAST(month(sale_date) AS INTEGER) AS month,
       monthname(sale_date) AS month_name,
       CAST(day(sale_date) AS INTEGER) AS day_of_month,
       CAST(dayofweek(sale_date) + 1 AS INTEGER) AS day_of_week,
       CAST(week(sale_date) AS INTEGER) AS week_of_year,
       dayofweek(sale_date) IN (0, 6) AS is_weekend
FROM dates
