-- The five products with the most revenue in each store (DuckDB).
WITH sales AS (
  SELECT * FROM sale_records
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC) = 1
), per AS (SELECT store_id, product_id, sum(revenue) AS r, sum(quantity) AS q FROM sales GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY r DESC, product_id) AS k FROM per)
SELECT store_id, CAST(k AS INTEGER) AS rank_in_store, product_id, CAST(r AS DECIMAL(38,2)) AS revenue,
       CAST(q AS BIGINT) AS units
FROM ranked WHERE k <= 5
