-- Rows of each raw table as stored (DuckDB).
SELECT 'stores' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM stores
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'inventory_daily', count(*) FROM inventory_daily
UNION ALL SELECT 'sale_records', count(*) FROM sale_records
UNION ALL SELECT 'sale_uploads', count(*) FROM sale_uploads
