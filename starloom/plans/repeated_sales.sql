-- repeated_sales: rows that landed more than once, with their number of copies.
SELECT *, count(*) AS copies FROM sales_raw GROUP BY ALL HAVING count(*) > 1
