-- The ten products with the highest revenue and their rank (DuckDB).
WITH sales AS (
  SELECT * FROM sale_records
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC) = 1
), per_product AS (
  SELECT p.product_id, p.product_name, p.category, sum(s.revenue) AS r, sum(s.quantity) AS units
  FROM sales s JOIN products p ON p.product_id = s.product_id
  GROUP BY 1, 2, 3
), ranked AS (
  SELECT *, rank() OVER (ORDER BY r DESC) AS revenue_rank FROM per_product
)
SELECT product_id, product_name, category, CAST(round(r, 2) AS DOUBLE) AS total_revenue,
       CAST(units AS BIGINT) AS units_sold, CAST(revenue_rank AS BIGINT) AS revenue_rank
FROM ranked ORDER BY r DESC, product_id LIMIT 10
