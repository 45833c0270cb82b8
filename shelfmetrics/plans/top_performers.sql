-- The best product and the best store by revenue (DuckDB).
WITH sales AS (
  SELECT * FROM sale_records
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC) = 1
), st AS (SELECT DISTINCT * FROM stores),
best_product AS (
  SELECT 'product' AS entity, p.product_id AS id, p.product_name AS name, sum(s.revenue) AS r
  FROM sales s JOIN products p ON p.product_id = s.product_id
  GROUP BY 2, 3 ORDER BY r DESC, id LIMIT 1
), best_store AS (
  SELECT 'store' AS entity, st.store_id AS id, st.store_name AS name, sum(s.revenue) AS r
  FROM sales s JOIN st ON st.store_id = s.store_id
  GROUP BY 2, 3 ORDER BY r DESC, id LIMIT 1
)
SELECT entity, id, name, CAST(round(r, 2) AS DOUBLE) AS total_revenue FROM best_product
UNION ALL
SELECT entity, id, name, CAST(round(r, 2) AS DOUBLE) AS total_revenue FROM best_store
