-- Category share of revenue within each region, with rank (DuckDB).
WITH sales AS (
  SELECT * FROM sale_records
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC) = 1
), st AS (SELECT DISTINCT * FROM stores),
per AS (
  SELECT st.region, p.category, sum(s.revenue) AS r
  FROM sales s JOIN st ON st.store_id = s.store_id JOIN products p ON p.product_id = s.product_id
  GROUP BY 1, 2
)
SELECT region, category, CAST(r AS DECIMAL(38,2)) AS revenue,
       CASE WHEN sum(r) OVER (PARTITION BY region) <> 0 THEN
         CAST(r AS DOUBLE) / CAST(sum(r) OVER (PARTITION BY region) AS DOUBLE) END AS region_share,
       CAST(rank() OVER (PARTITION BY region ORDER BY r DESC) AS INTEGER) AS share_rank
FROM per
