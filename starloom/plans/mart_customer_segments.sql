-- mart_customer_segments: scores by the share of customers who do strictly worse.
WITH sales AS (
    SELECT * FROM sales_raw
    WHERE sale_date IS NOT NULL AND sale_customer_id IS NOT NULL AND sale_seller_id IS NOT NULL AND sale_product_id IS NOT NULL AND store_name IS NOT NULL AND supplier_name IS NOT NULL
), customers AS (
    SELECT sale_customer_id AS customer_id, max(sale_date) AS last_date, count(*) AS orders,
           CAST(sum(sale_total_price) AS DECIMAL(22,2)) AS total_spent
    FROM sales GROUP BY 1
), scored AS (
    SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_date) - 1) // count(*) OVER () AS INTEGER) AS r,
           CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS f,
           CAST(1 + 5 * (rank() OVER (ORDER BY total_spent NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS m
    FROM customers
)
SELECT customer_id, CAST((SELECT max(last_date) FROM customers) - last_date AS INTEGER), orders, total_spent,
       r, f, m, concat(r, f, m)
FROM scored
