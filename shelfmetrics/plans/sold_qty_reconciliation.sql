-- Store-product-days where snapshot units sold and sale quantities disagree (DuckDB).
WITH sales AS (
  SELECT * FROM sale_records
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC) = 1
), stock AS (SELECT DISTINCT * FROM inventory_daily),
a AS (SELECT date, store_id, product_id, sum(sold_qty) AS sold_qty FROM stock GROUP BY 1, 2, 3),
b AS (SELECT date, store_id, product_id, sum(quantity) AS q FROM sales GROUP BY 1, 2, 3),
j AS (
  SELECT coalesce(a.date, b.date) AS date, coalesce(a.store_id, b.store_id) AS store_id,
         coalesce(a.product_id, b.product_id) AS product_id,
         CAST(coalesce(a.sold_qty, 0) AS BIGINT) AS sold_qty, CAST(coalesce(b.q, 0) AS BIGINT) AS sales_quantity
  FROM a FULL JOIN b ON a.date = b.date AND a.store_id = b.store_id AND a.product_id = b.product_id
)
SELECT *, sales_quantity - sold_qty AS difference FROM j WHERE sales_quantity <> sold_qty
