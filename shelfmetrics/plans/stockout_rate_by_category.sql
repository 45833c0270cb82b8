-- Unweighted mean of rounded product stockout rates per category (DuckDB).
WITH stock AS (SELECT DISTINCT * FROM inventory_daily),
per_product AS (
  SELECT p.product_id, p.category, count(*) AS d, sum(i.stockout_flag) AS f
  FROM stock i JOIN products p ON p.product_id = i.product_id GROUP BY 1, 2
), rates AS (
  SELECT category, CAST(sign(f) * ((abs(CAST(f AS HUGEINT)) * 20000 + d) // (2 * d)) AS DECIMAL(38,0)) AS bp
  FROM per_product
)
SELECT category, CAST(sum(bp) AS DOUBLE) / 100.0 / count(*) AS stockout_rate_pct
FROM rates GROUP BY category ORDER BY stockout_rate_pct DESC, category
