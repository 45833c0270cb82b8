-- Revenue and units by region and category with subtotals (DuckDB).
WITH sales AS (
  SELECT * FROM sale_records
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC) = 1
), st AS (SELECT DISTINCT * FROM stores),
j AS (
  SELECT st.region, p.category, s.revenue, s.quantity
  FROM sales s JOIN st ON st.store_id = s.store_id JOIN products p ON p.product_id = s.product_id
)
SELECT 'region_category' AS level, region, category, CAST(sum(revenue) AS DOUBLE) AS revenue,
       CAST(sum(quantity) AS BIGINT) AS units FROM j GROUP BY 2, 3
UNION ALL
SELECT 'region', region, NULL, CAST(sum(revenue) AS DOUBLE), CAST(sum(quantity) AS BIGINT) FROM j GROUP BY 2
UNION ALL
SELECT 'total', NULL, NULL, CAST(sum(revenue) AS DOUBLE), CAST(sum(quantity) AS BIGINT) FROM j
