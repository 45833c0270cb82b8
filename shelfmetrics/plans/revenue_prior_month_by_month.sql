-- Company revenue per calendar month against the previous calendar month (DuckDB).
WITH sales AS (
  SELECT * FROM sale_records
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC) = 1
), bounds AS (
  SELECT min(d) AS lo, max(d) AS hi FROM (SELECT date AS d FROM inventory_daily UNION ALL SELECT date FROM sale_records)
), months AS (
  SELECT CAST(m AS DATE) AS m FROM bounds, generate_series(date_trunc('month', lo), date_trunc('month', hi), INTERVAL 1 MONTH) t(m)
), monthly AS (SELECT CAST(date_trunc('month', date) AS DATE) AS m, sum(revenue) AS r FROM sales GROUP BY 1)
SELECT strftime(months.m, '%Y-%m') AS year_month, CAST(a.r AS DOUBLE) AS total_revenue,
       CAST(b.r AS DOUBLE) AS revenue_prior_month,
       CASE WHEN b.r <> 0 THEN CAST(coalesce(a.r, 0) - b.r AS DOUBLE) / CAST(b.r AS DOUBLE) END AS revenue_mom_pct
FROM months LEFT JOIN monthly a ON a.m = months.m
LEFT JOIN monthly b ON b.m = CAST(months.m - INTERVAL 1 MONTH AS DATE)
