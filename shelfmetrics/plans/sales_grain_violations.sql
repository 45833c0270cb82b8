-- Current sales without a selling snapshot on their date, store and product (DuckDB).
WITH sales AS (
  SELECT * FROM sale_records
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC) = 1
)
SELECT 'sale_records' AS table_name, 'sales_grain' AS constraint_name, CAST(count(*) AS BIGINT) AS violations
FROM sales s
WHERE NOT EXISTS (SELECT 1 FROM inventory_daily i
                  WHERE i.date = s.date AND i.store_id = s.store_id AND i.product_id = s.product_id AND i.sold_qty > 0)
