-- Share of tracked store-days out of stock, per product, in percent (DuckDB).
WITH stock AS (SELECT DISTINCT * FROM inventory_daily),
per_product AS (
  SELECT p.product_id, p.product_name, p.category, count(*) AS days_tracked,
         sum(i.stockout_flag) AS stockout_days
  FROM stock i JOIN products p ON p.product_id = i.product_id
  GROUP BY 1, 2, 3
)
SELECT product_id, product_name, category, CAST(days_tracked AS BIGINT) AS days_tracked,
       CAST(stockout_days AS BIGINT) AS stockout_days,
       sign(stockout_days) * ((abs(CAST(stockout_days AS HUGEINT)) * 20000 + days_tracked) // (2 * days_tracked)) / 100.0
         AS stockout_rate_pct
FROM per_product ORDER BY stockout_rate_pct DESC, product_id
