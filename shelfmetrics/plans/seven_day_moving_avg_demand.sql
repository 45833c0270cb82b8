-- Daily units per product with a trailing seven-row moving average (DuckDB).
WITH stock AS (SELECT DISTINCT * FROM inventory_daily),
daily AS (SELECT product_id, date, sum(sold_qty) AS u FROM stock GROUP BY 1, 2),
win AS (
  SELECT product_id, date, u,
         sum(u) OVER w AS s, count(u) OVER w AS n
  FROM daily
  WINDOW w AS (PARTITION BY product_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT product_id, date, CAST(u AS BIGINT) AS daily_units,
       sign(s) * ((abs(CAST(s AS HUGEINT)) * 200 + n) // (2 * n)) / 100.0 AS moving_avg_7d
FROM win ORDER BY product_id, date
