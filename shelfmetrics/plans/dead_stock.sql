-- Store-products with stock at their latest snapshot and no sale in the final 90 days (DuckDB).
WITH sales AS (
  SELECT * FROM sale_records
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC) = 1
), stock AS (SELECT DISTINCT * FROM inventory_daily),
horizon AS (SELECT max(date) AS l FROM stock),
latest AS (
  SELECT * FROM stock QUALIFY row_number() OVER (PARTITION BY store_id, product_id ORDER BY date DESC) = 1
), last_sale AS (SELECT store_id, product_id, max(date) AS last_sale_date FROM sales GROUP BY 1, 2)
SELECT l.store_id, l.product_id, l.date AS snapshot_date, l.closing_stock, ls.last_sale_date,
       CAST(l.closing_stock * p.unit_cost AS DECIMAL(38,2)) AS stock_value
FROM latest l CROSS JOIN horizon h
LEFT JOIN last_sale ls ON ls.store_id = l.store_id AND ls.product_id = l.product_id
LEFT JOIN products p ON p.product_id = l.product_id
WHERE l.closing_stock > 0 AND (ls.last_sale_date IS NULL OR ls.last_sale_date <= h.l - 90)
