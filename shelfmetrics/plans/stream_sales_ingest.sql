-- Final state of the streamed sales table: the latest version of each sale (DuckDB).
SELECT sale_id, date, store_id, product_id, quantity, unit_price, discount_pct, revenue, ingested_at
FROM sale_records
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC) = 1
