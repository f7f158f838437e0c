WITH bought AS (
  SELECT DISTINCT sale_customer_id AS c, sale_product_id AS p
  FROM sales_raw
  WHERE sale_date IS NOT NULL AND sale_customer_id IS NOT NULL AND sale_seller_id IS NOT NULL
    AND sale_product_id IS NOT NULL AND store_name IS NOT NULL AND supplier_name IS NOT NULL
),
buyers AS (SELECT p, count(*) AS n FROM bought GROUP BY p),
pairs AS (
  SELECT a.p AS p, b.p AS q, count(*) AS common
  FROM bought a JOIN bought b ON a.c = b.c AND a.p <> b.p
  GROUP BY a.p, b.p
),
scored AS (
  SELECT pairs.p, q, common, common::DOUBLE / (x.n + y.n - common) AS similarity
  FROM pairs JOIN buyers x ON x.p = pairs.p JOIN buyers y ON y.p = q
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY p ORDER BY similarity DESC, q) AS rank FROM scored
)
SELECT p AS product_id, rank, q AS other_product_id, common AS common_buyers, similarity
FROM ranked WHERE rank <= 5
