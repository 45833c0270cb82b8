-- Errors of three one-day-ahead demand forecasts per product, each level from the one before (DuckDB).
WITH RECURSIVE stock AS (SELECT DISTINCT * FROM inventory_daily),
daily AS (
  SELECT product_id, date, sum(sold_qty) AS x, row_number() OVER (PARTITION BY product_id ORDER BY date) AS i
  FROM stock GROUP BY 1, 2
), smooth(product_id, i, level) AS (
  SELECT product_id, i, CAST(x AS DOUBLE) FROM daily WHERE i = 1
  UNION ALL
  SELECT d.product_id, d.i, 0.3 * d.x + 0.7 * s.level
  FROM smooth s JOIN daily d ON d.product_id = s.product_id AND d.i = s.i + 1
), errors AS (
  SELECT d.product_id, count(*) AS days_scored,
         avg(abs(d.x - (SELECT avg(p.x) FROM daily p WHERE p.product_id = d.product_id AND p.i BETWEEN d.i - 7 AND d.i - 1))) AS mae_moving_avg,
         avg(CAST(abs(d.x - w.x) AS DOUBLE)) AS mae_last_week, avg(abs(d.x - s.level)) AS mae_smoothing
  FROM daily d JOIN daily w ON w.product_id = d.product_id AND w.date = d.date - 7
  JOIN smooth s ON s.product_id = d.product_id AND s.i = d.i - 1
  WHERE d.i > 7 GROUP BY 1
)
SELECT *, CASE WHEN mae_moving_avg <= least(mae_last_week, mae_smoothing) + 1e-9 THEN 'moving_avg'
               WHEN mae_last_week <= mae_smoothing + 1e-9 THEN 'last_week' ELSE 'smoothing' END AS best_method
FROM errors
