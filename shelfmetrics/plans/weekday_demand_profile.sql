-- Units and revenue by category and weekday with mean units per selling day (DuckDB).
WITH sales AS (
  SELECT * FROM sale_records
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC) = 1
)
SELECT p.category, dayname(s.date) AS day_of_week, CAST(sum(s.quantity) AS BIGINT) AS units,
       CAST(sum(s.revenue) AS DOUBLE) AS revenue, CAST(count(DISTINCT s.date) AS BIGINT) AS selling_days,
       sum(s.quantity) / count(DISTINCT s.date) AS avg_daily_units
FROM sales s JOIN products p ON p.product_id = s.product_id
GROUP BY 1, 2
