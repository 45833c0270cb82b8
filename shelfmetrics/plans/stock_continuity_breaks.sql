-- Snapshots whose stock does not carry over or does not balance (DuckDB).
WITH stock AS (SELECT DISTINCT * FROM inventory_daily),
w AS (
  SELECT *, lag(closing_stock) OVER (PARTITION BY store_id, product_id ORDER BY date) AS prev FROM stock
)
SELECT date, store_id, product_id, 'carry' AS kind, CAST(prev AS BIGINT) AS expected, CAST(opening_stock AS BIGINT) AS actual
FROM w WHERE opening_stock <> prev
UNION ALL
SELECT date, store_id, product_id, 'balance', CAST(opening_stock + received_qty - sold_qty AS BIGINT), CAST(closing_stock AS BIGINT)
FROM w WHERE closing_stock <> opening_stock + received_qty - sold_qty
