-- Fact rows whose store or product id is unknown or null (DuckDB).
SELECT 'inventory_daily' AS table_name, 'store_id' AS column_name,
       CAST(count(*) AS BIGINT) AS violations
FROM inventory_daily f WHERE f.store_id IS NULL OR f.store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL)
UNION ALL
SELECT 'inventory_daily', 'product_id', count(*)
FROM inventory_daily f WHERE f.product_id IS NULL OR f.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'sale_records', 'store_id', count(*)
FROM sale_records f WHERE f.store_id IS NULL OR f.store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL)
UNION ALL
SELECT 'sale_records', 'product_id', count(*)
FROM sale_records f WHERE f.product_id IS NULL OR f.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
