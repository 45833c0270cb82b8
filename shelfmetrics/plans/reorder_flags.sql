-- Reorder Now or OK per distinct snapshot key (DuckDB).
WITH per AS (
  SELECT date, store_id, product_id,
         CASE WHEN min(closing_stock) = max(closing_stock) THEN min(closing_stock) END AS closing_stock,
         CASE WHEN min(reorder_point) = max(reorder_point) THEN min(reorder_point) END AS reorder_point
  FROM inventory_daily GROUP BY 1, 2, 3
)
SELECT date, store_id, product_id, closing_stock, reorder_point,
       CASE WHEN coalesce(closing_stock, 0) <= coalesce(reorder_point, 0) THEN 'Reorder Now' ELSE 'OK' END AS below_reorder_point
FROM per
