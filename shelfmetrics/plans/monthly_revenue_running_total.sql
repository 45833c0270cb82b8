-- Monthly revenue per store and the cumulative revenue to date (DuckDB).
WITH sales AS (
  SELECT * FROM sale_records
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC) = 1
), monthly AS (
  SELECT store_id, strftime(date, '%Y-%m') AS sales_month, sum(revenue) AS r
  FROM sales GROUP BY 1, 2
)
SELECT store_id, sales_month, CAST(round(r, 2) AS DOUBLE) AS monthly_revenue,
       CAST(round(sum(r) OVER (PARTITION BY store_id ORDER BY sales_month
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2) AS DOUBLE) AS running_total_revenue
FROM monthly ORDER BY store_id, sales_month
