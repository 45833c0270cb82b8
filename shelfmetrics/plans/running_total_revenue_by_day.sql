-- Cumulative company revenue on every day of the data's range (DuckDB).
WITH sales AS (
  SELECT * FROM sale_records
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC) = 1
), bounds AS (
  SELECT min(d) AS lo, max(d) AS hi FROM (SELECT date AS d FROM inventory_daily UNION ALL SELECT date FROM sale_records)
), days AS (SELECT CAST(d AS DATE) AS date FROM bounds, generate_series(lo, hi, INTERVAL 1 DAY) t(d)),
daily AS (SELECT date, sum(revenue) AS r FROM sales GROUP BY 1)
SELECT days.date, CAST(daily.r AS DOUBLE) AS daily_revenue,
       CAST(sum(daily.r) OVER (ORDER BY days.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
         AS running_total_revenue
FROM days LEFT JOIN daily USING (date)
