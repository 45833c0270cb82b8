-- Daily store revenue over its selling span with the trailing 28-day sum (DuckDB).
WITH sales AS (
  SELECT * FROM sale_records
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC) = 1
), daily AS (SELECT store_id, date, sum(revenue) AS r FROM sales GROUP BY 1, 2),
spans AS (SELECT store_id, min(date) AS lo, max(date) AS hi FROM daily GROUP BY 1),
spine AS (
  SELECT store_id, CAST(d AS DATE) AS day FROM spans, generate_series(lo, hi, INTERVAL 1 DAY) t(d)
)
SELECT sp.store_id, sp.day, CAST(coalesce(d.r, 0) AS DECIMAL(38,2)) AS revenue,
       CAST((SELECT coalesce(sum(x.r), 0) FROM daily x WHERE x.store_id = sp.store_id
             AND x.date BETWEEN sp.day - 27 AND sp.day) AS DECIMAL(38,2)) AS revenue_28d
FROM spine sp LEFT JOIN daily d ON d.store_id = sp.store_id AND d.date = sp.day
