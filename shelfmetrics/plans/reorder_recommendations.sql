-- Latest snapshots at or below their reorder point, with expected arrival (DuckDB).
WITH stock AS (SELECT DISTINCT * FROM inventory_daily),
latest AS (
  SELECT * FROM stock
  QUALIFY row_number() OVER (PARTITION BY store_id, product_id ORDER BY date DESC) = 1
)
SELECT l.store_id, l.product_id, l.date AS snapshot_date, l.closing_stock, l.reorder_point, l.reorder_qty,
       p.lead_time_days, CAST(l.date + CAST(p.lead_time_days AS INTEGER) AS DATE) AS expected_arrival
FROM latest l LEFT JOIN products p ON p.product_id = l.product_id
WHERE l.closing_stock IS NOT NULL AND l.reorder_point IS NOT NULL AND l.closing_stock <= l.reorder_point
