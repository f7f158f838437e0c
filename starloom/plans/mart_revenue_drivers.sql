WITH sales AS (
    SELECT supplier_name AS name, sale_product_id AS product, year(sale_date) AS year, sale_quantity, sale_total_price
    FROM sales_raw
    WHERE sale_date IS NOT NULL AND sale_customer_id IS NOT NULL AND sale_seller_id IS NOT NULL
      AND sale_product_id IS NOT NULL AND store_name IS NOT NULL AND supplier_name IS NOT NULL
), sold AS (
    SELECT name, product, year, sum(sale_total_price) AS r, sum(sale_quantity) AS u FROM sales
    WHERE sale_quantity IS NOT NULL AND sale_total_price IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT DISTINCT year FROM sales WHERE year - 1 IN (SELECT year FROM sales)
), pairs AS (
    SELECT c.year, coalesce(n.name, o.name) AS name, coalesce(n.r, 0) AS r1, coalesce(n.u, 0) AS u1,
           coalesce(o.r, 0) AS r0, coalesce(o.u, 0) AS u0
    FROM compared c, (SELECT DISTINCT name, product FROM sold) p
    LEFT JOIN sold n ON n.name = p.name AND n.product = p.product AND n.year = c.year
    LEFT JOIN sold o ON o.name = p.name AND o.product = p.product AND o.year = c.year - 1
    WHERE n.name IS NOT NULL OR o.name IS NOT NULL
)
SELECT name, year::INTEGER AS year, sum(r1)::DECIMAL(22,2) AS revenue, sum(r0)::DECIMAL(22,2) AS prev_revenue,
       round(coalesce(sum((u1 - u0) * r0::DOUBLE / u0) FILTER (u0 > 0 AND u1 > 0), 0), 4) + 0.0 AS volume_effect,
       round(coalesce(sum(r1::DOUBLE - u1 * r0::DOUBLE / u0) FILTER (u0 > 0 AND u1 > 0), 0), 4) + 0.0 AS price_effect,
       round(coalesce(sum(r1::DOUBLE - r0) FILTER (NOT (u0 > 0 AND u1 > 0)), 0), 4) + 0.0 AS range_effect
FROM pairs GROUP BY name, year
