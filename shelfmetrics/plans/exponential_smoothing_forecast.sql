-- Next-day demand per product by simple exponential smoothing, alpha 0.3 (DuckDB).
WITH RECURSIVE stock AS (SELECT DISTINCT * FROM inventory_daily),
daily AS (
  SELECT product_id, date, sum(sold_qty) AS x,
         row_number() OVER (PARTITION BY product_id ORDER BY date) AS i
  FROM stock GROUP BY 1, 2
), smooth(product_id, i, level) AS (
  SELECT product_id, i, CAST(x AS DOUBLE) FROM daily WHERE i = 1
  UNION ALL
  SELECT d.product_id, d.i, 0.3 * d.x + 0.7 * s.level
  FROM smooth s JOIN daily d ON d.product_id = s.product_id AND d.i = s.i + 1
)
SELECT d.product_id, max(d.date) AS last_date, CAST(count(*) AS BIGINT) AS observations,
       (SELECT s.level FROM smooth s WHERE s.product_id = d.product_id ORDER BY s.i DESC LIMIT 1) AS forecast_units
FROM daily d GROUP BY d.product_id
