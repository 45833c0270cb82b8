-- Stock at each store-product's latest snapshot and days it lasts at the 28-day rate (DuckDB).
WITH stock AS (SELECT DISTINCT * FROM inventory_daily),
last AS (SELECT store_id, product_id, max(date) AS last_date FROM stock GROUP BY 1, 2),
agg AS (
  SELECT l.store_id, l.product_id, l.last_date,
         max(CASE WHEN s.date = l.last_date THEN s.closing_stock END) AS closing_stock,
         coalesce(sum(CASE WHEN s.date > l.last_date - 28 THEN s.sold_qty END), 0) / 28.0 AS avg_daily_units
  FROM last l JOIN stock s USING (store_id, product_id) GROUP BY 1, 2, 3
)
SELECT store_id, product_id, last_date, closing_stock, avg_daily_units,
       CASE WHEN avg_daily_units <> 0 THEN closing_stock / avg_daily_units END AS days_of_supply
FROM agg
