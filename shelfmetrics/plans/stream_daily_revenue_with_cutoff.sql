-- Daily store revenue from rows that arrived within seven days after their sale day (DuckDB).
WITH on_time AS (
  SELECT * FROM sale_records
  WHERE epoch_us(ingested_at) < CAST(date_diff('day', DATE '1970-01-01', date) + 8 AS BIGINT) * 86400000000
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC) = 1
)
SELECT store_id, date, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, CAST(count(*) AS BIGINT) AS sale_count
FROM on_time GROUP BY 1, 2
