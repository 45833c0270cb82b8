-- Monthly category revenue against the same month a year earlier (DuckDB).
WITH sales AS (
  SELECT * FROM sale_records
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC) = 1
), per AS (
  SELECT p.category, date_trunc('month', s.date) AS m, sum(s.revenue) AS r
  FROM sales s JOIN products p ON p.product_id = s.product_id GROUP BY 1, 2
)
SELECT a.category, strftime(a.m, '%Y-%m') AS year_month, CAST(a.r AS DECIMAL(38,2)) AS revenue,
       CAST(b.r AS DECIMAL(38,2)) AS prior_year_revenue,
       CASE WHEN b.r <> 0 THEN CAST(a.r - b.r AS DOUBLE) / CAST(b.r AS DOUBLE) END AS yoy_growth
FROM per a LEFT JOIN per b ON b.category = a.category AND b.m = a.m - INTERVAL 12 MONTH
