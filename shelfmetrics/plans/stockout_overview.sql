-- Mean product stockout rate and the worst product (DuckDB).
WITH stock AS (SELECT DISTINCT * FROM inventory_daily),
per_product AS (
  SELECT p.product_id, p.product_name, count(*) AS d, sum(i.stockout_flag) AS f
  FROM stock i JOIN products p ON p.product_id = i.product_id GROUP BY 1, 2
), rates AS (
  SELECT product_id, product_name,
         CAST(sign(f) * ((abs(CAST(f AS HUGEINT)) * 20000 + d) // (2 * d)) AS DECIMAL(38,0)) AS bp
  FROM per_product
), worst AS (SELECT * FROM rates ORDER BY bp DESC, product_id LIMIT 1)
SELECT (SELECT CAST(sum(bp) AS DOUBLE) / 100.0 / count(*) FROM rates) AS avg_rate_pct,
       (SELECT product_id FROM worst) AS worst_product_id,
       (SELECT product_name FROM worst) AS worst_product_name,
       (SELECT CAST(bp AS DOUBLE) / 100.0 FROM worst) AS worst_rate_pct
