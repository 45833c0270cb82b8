-- Units, revenue and mean per-sale price per month and category (DuckDB).
WITH sales AS (
  SELECT * FROM sale_records
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC) = 1
)
SELECT strftime(s.date, '%Y-%m') AS sales_month,
       p.category,
       CAST(sum(s.quantity) AS BIGINT) AS units_sold,
       CAST(round(sum(s.revenue), 2) AS DOUBLE) AS total_revenue,
       CAST(round(avg(CASE WHEN s.quantity <> 0 THEN s.revenue / s.quantity END), 2) AS DOUBLE) AS avg_selling_price
FROM sales s JOIN products p ON p.product_id = s.product_id
GROUP BY 1, 2
ORDER BY 1, 4 DESC, 2
