WITH sales AS (
  SELECT sale_customer_id AS c, date_trunc('month', sale_date)::DATE AS month, sale_total_price AS price
  FROM sales_raw
  WHERE sale_date IS NOT NULL AND sale_customer_id IS NOT NULL AND sale_seller_id IS NOT NULL
    AND sale_product_id IS NOT NULL AND store_name IS NOT NULL AND supplier_name IS NOT NULL
),
firsts AS (SELECT c, min(month) AS cohort FROM sales GROUP BY c),
cohorts AS (SELECT cohort, count(*) AS customers FROM firsts GROUP BY cohort),
grid AS (
  SELECT cohort, customers, n::INT AS months_since, (cohort + to_months(n::INT))::DATE AS month
  FROM cohorts, range(0, 2400) AS r(n)
  WHERE cohort + to_months(n::INT) <= (SELECT max(month) FROM sales)
),
filled AS (
  SELECT g.cohort, months_since, customers, count(DISTINCT s.c) AS active,
         coalesce(sum(price), 0)::DECIMAL(22, 2) AS revenue
  FROM grid g LEFT JOIN (SELECT * FROM sales JOIN firsts USING (c)) s ON s.cohort = g.cohort AND s.month = g.month
  GROUP BY ALL
)
SELECT cohort, months_since, customers, active, active / customers AS retention, revenue,
       (sum(revenue) OVER (PARTITION BY cohort ORDER BY months_since))::DOUBLE / customers AS value_per_customer
FROM filled
