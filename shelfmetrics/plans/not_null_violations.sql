-- Null count of every required column (DuckDB).
SELECT table_name, column_name, CAST(violations AS BIGINT) AS violations FROM (
  UNPIVOT (SELECT 'stores' AS table_name,
                  count_if(store_id IS NULL) AS store_id, count_if(store_name IS NULL) AS store_name,
                  count_if(region IS NULL) AS region, count_if(store_type IS NULL) AS store_type
           FROM stores)
  ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE violations
  UNION ALL
  UNPIVOT (SELECT 'products' AS table_name,
                  count_if(product_id IS NULL) AS product_id, count_if(product_name IS NULL) AS product_name,
                  count_if(category IS NULL) AS category, count_if(subcategory IS NULL) AS subcategory,
                  count_if(unit_cost IS NULL) AS unit_cost, count_if(unit_price IS NULL) AS unit_price
           FROM products)
  ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE violations
  UNION ALL
  UNPIVOT (SELECT 'inventory_daily' AS table_name,
                  count_if(date IS NULL) AS date, count_if(store_id IS NULL) AS store_id,
                  count_if(product_id IS NULL) AS product_id, count_if(opening_stock IS NULL) AS opening_stock,
                  count_if(received_qty IS NULL) AS received_qty, count_if(sold_qty IS NULL) AS sold_qty,
                  count_if(closing_stock IS NULL) AS closing_stock, count_if(reorder_point IS NULL) AS reorder_point,
                  count_if(reorder_qty IS NULL) AS reorder_qty, count_if(stockout_flag IS NULL) AS stockout_flag
           FROM inventory_daily)
  ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE violations
  UNION ALL
  UNPIVOT (SELECT 'sale_records' AS table_name,
                  count_if(sale_id IS NULL) AS sale_id, count_if(date IS NULL) AS date,
                  count_if(store_id IS NULL) AS store_id, count_if(product_id IS NULL) AS product_id,
                  count_if(quantity IS NULL) AS quantity, count_if(unit_price IS NULL) AS unit_price,
                  count_if(discount_pct IS NULL) AS discount_pct, count_if(revenue IS NULL) AS revenue
           FROM sale_records)
  ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE violations
)
