-- Seasonal index of category revenue per month of year over complete months (DuckDB).
WITH sales AS (
  SELECT * FROM sale_records
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC) = 1
), kept AS (
  SELECT p.category, s.date, s.revenue FROM sales s JOIN products p ON p.product_id = s.product_id
), bounds AS (SELECT min(date) AS lo, max(date) AS hi FROM kept),
months AS (
  SELECT CAST(m AS DATE) AS m FROM bounds, generate_series(date_trunc('month', lo), date_trunc('month', hi), INTERVAL 1 MONTH) t(m)
  WHERE CAST(m AS DATE) >= lo AND last_day(CAST(m AS DATE)) <= hi
), grid AS (
  SELECT c.category, months.m,
         coalesce((SELECT sum(k.revenue) FROM kept k WHERE k.category = c.category
                   AND date_trunc('month', k.date) = months.m), 0) AS r
  FROM (SELECT DISTINCT category FROM kept) c CROSS JOIN months
), by_month AS (
  SELECT category, CAST(month(m) AS INTEGER) AS month_of_year, count(*) AS months_used,
         CAST(sum(r) AS DOUBLE) / count(*) AS month_mean FROM grid GROUP BY 1, 2
), overall AS (SELECT category, CAST(sum(r) AS DOUBLE) / count(*) AS mean_all FROM grid GROUP BY 1)
SELECT b.category, b.month_of_year, CAST(b.months_used AS BIGINT) AS months_used, b.month_mean,
       CASE WHEN o.mean_all <> 0 THEN b.month_mean / o.mean_all END AS seasonal_index
FROM by_month b JOIN overall o USING (category)
