-- Charged revenue against list value per category (DuckDB).
WITH sales AS (
  SELECT * FROM sale_records
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC) = 1
)
SELECT p.category, CAST(sum(s.quantity * s.unit_price) AS DOUBLE) AS list_value,
       CAST(sum(s.revenue) AS DOUBLE) AS revenue,
       CASE WHEN sum(s.quantity * s.unit_price) <> 0 THEN
         CAST(sum(s.revenue) AS DOUBLE) / CAST(sum(s.quantity * s.unit_price) AS DOUBLE) END AS realized_share,
       CAST(count_if(s.discount_pct > 0) AS BIGINT) AS discounted_sales,
       CAST(count_if(s.discount_pct IS NULL) AS BIGINT) AS unknown_discount
FROM sales s JOIN products p ON p.product_id = s.product_id
GROUP BY 1
