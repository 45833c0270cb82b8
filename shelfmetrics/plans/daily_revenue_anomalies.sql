-- Store-days whose revenue departs three deviations from the previous 28 selling days (DuckDB).
WITH sales AS (
  SELECT * FROM sale_records
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC) = 1
), daily AS (SELECT store_id, date, CAST(sum(revenue) AS DOUBLE) AS revenue FROM sales GROUP BY 1, 2),
w AS (
  SELECT store_id, date, revenue,
         count(revenue) OVER p AS n, avg(revenue) OVER p AS baseline_mean, stddev_samp(revenue) OVER p AS baseline_std
  FROM daily
  WINDOW p AS (PARTITION BY store_id ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT store_id, date, revenue, baseline_mean, baseline_std, (revenue - baseline_mean) / baseline_std AS z_score
FROM w WHERE n = 28 AND baseline_std > 0 AND abs((revenue - baseline_mean) / baseline_std) >= 3
