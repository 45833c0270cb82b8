-- Revenue, units, order value, COGS and margin per store and month (DuckDB).
WITH sales AS (
  SELECT * FROM sale_records
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC) = 1
)
SELECT s.store_id, strftime(s.date, '%Y-%m') AS year_month,
       CAST(sum(s.revenue) AS DOUBLE) AS total_revenue,
       CAST(sum(s.quantity) AS BIGINT) AS total_units_sold,
       CAST(sum(s.revenue) AS DOUBLE) / count(DISTINCT s.sale_id) AS avg_order_value,
       CAST(sum(s.quantity * p.unit_cost) AS DOUBLE) AS total_cogs,
       CAST(sum(s.revenue) - coalesce(sum(s.quantity * p.unit_cost), 0) AS DOUBLE) AS gross_margin,
       CASE WHEN sum(s.revenue) <> 0 THEN
         CAST(sum(s.revenue) - coalesce(sum(s.quantity * p.unit_cost), 0) AS DOUBLE) / CAST(sum(s.revenue) AS DOUBLE) END
         AS gross_margin_pct
FROM sales s LEFT JOIN products p ON p.product_id = s.product_id AND p.unit_cost IS NOT NULL
GROUP BY 1, 2
