-- Distinct key values held by two or more rows, per table (DuckDB).
SELECT 'stores' AS table_name, 'primary_key' AS constraint_name, CAST(count(*) AS BIGINT) AS violations
FROM (SELECT store_id FROM stores WHERE store_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'products', 'primary_key', count(*)
FROM (SELECT product_id FROM products WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'inventory_daily', 'primary_key', count(*)
FROM (SELECT date, store_id, product_id FROM inventory_daily
      WHERE date IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL
      GROUP BY 1, 2, 3 HAVING count(*) > 1)
UNION ALL
SELECT 'sale_records', 'primary_key', count(*)
FROM (SELECT sale_id FROM sale_records WHERE sale_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
