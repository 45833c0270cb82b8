-- Final daily revenue per store once every sale has streamed in (DuckDB).
WITH sales AS (
  SELECT * FROM sale_records
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC) = 1
)
SELECT store_id, date, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, CAST(count(*) AS BIGINT) AS sale_count
FROM sales GROUP BY 1, 2
