-- Pareto A/B/C class of each sold product by cumulative revenue share (DuckDB).
WITH sales AS (
  SELECT * FROM sale_records
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC) = 1
), per_product AS (
  SELECT p.product_id, p.product_name, CAST(sum(s.revenue) * 100 AS HUGEINT) AS c
  FROM sales s JOIN products p ON p.product_id = s.product_id
  GROUP BY 1, 2
), running AS (
  SELECT *, sum(c) OVER (ORDER BY c DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run,
         sum(c) OVER () AS total
  FROM per_product
)
SELECT product_id, product_name, CAST(c / 100.0 AS DOUBLE) AS total_revenue,
       CASE WHEN total <> 0 THEN ((run * 20000 + total) // (2 * total)) / 100.0 END AS cumulative_revenue_pct,
       CASE WHEN total = 0 THEN 'C' WHEN run * 100 <= total * 80 THEN 'A'
            WHEN run * 100 <= total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM running ORDER BY c DESC, product_id
