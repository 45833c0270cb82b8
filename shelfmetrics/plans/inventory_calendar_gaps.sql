-- Days inside a store-product's tracked span without a snapshot (DuckDB).
WITH spans AS (SELECT store_id, product_id, min(date) AS lo, max(date) AS hi FROM inventory_daily GROUP BY 1, 2),
spine AS (
  SELECT store_id, product_id, CAST(d AS DATE) AS date FROM spans, generate_series(lo, hi, INTERVAL 1 DAY) t(d)
)
SELECT s.store_id, s.product_id, s.date FROM spine s
WHERE NOT EXISTS (SELECT 1 FROM inventory_daily i WHERE i.store_id = s.store_id AND i.product_id = s.product_id AND i.date = s.date)
