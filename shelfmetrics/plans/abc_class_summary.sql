-- Count and share of products and of revenue in each ABC class (DuckDB).
WITH sales AS (
  SELECT * FROM sale_records
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC) = 1
), per_product AS (
  SELECT p.product_id, CAST(sum(s.revenue) * 100 AS HUGEINT) AS c
  FROM sales s JOIN products p ON p.product_id = s.product_id
  GROUP BY 1
), running AS (
  SELECT *, sum(c) OVER (ORDER BY c DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run,
         sum(c) OVER () AS total, count(*) OVER () AS n_all
  FROM per_product
), classed AS (
  SELECT *, CASE WHEN total = 0 THEN 'C' WHEN run * 100 <= total * 80 THEN 'A'
                 WHEN run * 100 <= total * 95 THEN 'B' ELSE 'C' END AS abc_class
  FROM running
)
SELECT abc_class, CAST(count(*) AS BIGINT) AS product_count,
       ((count(*) * 20000 + any_value(n_all)) // (2 * any_value(n_all))) / 100.0 AS product_pct,
       CASE WHEN any_value(total) <> 0 THEN
         ((sum(c) * 20000 + any_value(total)) // (2 * any_value(total))) / 100.0 END AS revenue_pct
FROM classed GROUP BY abc_class ORDER BY abc_class
