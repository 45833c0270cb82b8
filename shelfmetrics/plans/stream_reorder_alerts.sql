-- Snapshots that first fall to or below the reorder point after a snapshot that did not (DuckDB).
WITH snap AS (
  SELECT DISTINCT store_id, product_id, date, closing_stock, reorder_point FROM inventory_daily
), judged AS (
  SELECT *, coalesce(closing_stock <= reorder_point, false) AS low FROM snap
), flagged AS (
  SELECT *, lag(low) OVER (PARTITION BY store_id, product_id ORDER BY date) AS prev_low FROM judged
)
SELECT store_id, product_id, date, closing_stock, reorder_point
FROM flagged WHERE low AND (prev_low IS NULL OR NOT prev_low)
