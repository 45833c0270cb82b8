-- The twenty products with the most sale rows as received (DuckDB).
SELECT product_id, CAST(count(*) AS BIGINT) AS est_rows FROM sale_records
GROUP BY 1 ORDER BY est_rows DESC, product_id LIMIT 20
