-- Units lost on stockout store-days against the prior 28 days without stockout (DuckDB).
WITH stock AS (SELECT DISTINCT * FROM inventory_daily)
SELECT s.store_id, s.product_id, s.date, s.sold_qty, b.baseline_units,
       CASE WHEN b.baseline_units IS NOT NULL THEN greatest(b.baseline_units - s.sold_qty, 0.0) END AS lost_units
FROM stock s, LATERAL (
  SELECT avg(x.sold_qty) AS baseline_units FROM stock x
  WHERE x.store_id = s.store_id AND x.product_id = s.product_id AND x.stockout_flag = 0
    AND x.date BETWEEN s.date - 28 AND s.date - 1
) b
WHERE s.stockout_flag = 1
