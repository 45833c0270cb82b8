-- Sales per store and lateness band at first arrival (DuckDB).
WITH first AS (
  SELECT * FROM sale_records
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at) = 1
), banded AS (
  SELECT store_id, revenue,
         date_diff('day', date, CAST(timezone('UTC', ingested_at) AS DATE)) AS late FROM first
)
SELECT store_id, CASE WHEN late <= 1 THEN '0-1' WHEN late <= 7 THEN '2-7' WHEN late <= 30 THEN '8-30' ELSE '31+' END
         AS lateness_band,
       CAST(count(*) AS BIGINT) AS sale_count, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
FROM banded GROUP BY 1, 2
