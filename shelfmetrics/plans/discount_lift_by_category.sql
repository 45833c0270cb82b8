-- Mean units per sale with and without a discount, per category (DuckDB).
WITH sales AS (
  SELECT * FROM sale_records
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC) = 1
)
SELECT p.category,
       CAST(count_if(s.discount_pct > 0) AS BIGINT) AS discounted_sales,
       CAST(count_if(NOT s.discount_pct > 0) AS BIGINT) AS full_price_sales,
       avg(CASE WHEN s.discount_pct > 0 THEN s.quantity END) AS mean_qty_discounted,
       avg(CASE WHEN NOT s.discount_pct > 0 THEN s.quantity END) AS mean_qty_full_price,
       avg(CASE WHEN s.discount_pct > 0 THEN s.quantity END) / avg(CASE WHEN NOT s.discount_pct > 0 THEN s.quantity END) AS lift
FROM sales s JOIN products p ON p.product_id = s.product_id
WHERE s.quantity <> 0 AND s.discount_pct IS NOT NULL
GROUP BY 1
