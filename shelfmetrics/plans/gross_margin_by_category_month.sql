-- Revenue, COGS and gross margin per category and month (DuckDB).
WITH sales AS (
  SELECT * FROM sale_records
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC) = 1
)
SELECT p.category, strftime(s.date, '%Y-%m') AS year_month,
       CAST(sum(s.revenue) AS DOUBLE) AS revenue,
       CAST(sum(s.quantity * p.unit_cost) AS DOUBLE) AS cogs,
       CAST(sum(s.revenue) - coalesce(sum(s.quantity * p.unit_cost), 0) AS DOUBLE) AS gross_margin,
       CASE WHEN sum(s.revenue) <> 0 THEN
         CAST(sum(s.revenue) - coalesce(sum(s.quantity * p.unit_cost), 0) AS DOUBLE) / CAST(sum(s.revenue) AS DOUBLE) END
         AS margin_pct
FROM sales s JOIN products p ON p.product_id = s.product_id
GROUP BY 1, 2
