-- Whole-period revenue per category and its rank (DuckDB).
WITH sales AS (
  SELECT * FROM sale_records
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC) = 1
), per_category AS (
  SELECT p.category, sum(s.revenue) AS r
  FROM sales s JOIN products p ON p.product_id = s.product_id GROUP BY 1
)
SELECT category, CAST(round(r, 2) AS DOUBLE) AS total_revenue,
       CAST(rank() OVER (ORDER BY r DESC) AS BIGINT) AS revenue_rank
FROM per_category ORDER BY revenue_rank, category
