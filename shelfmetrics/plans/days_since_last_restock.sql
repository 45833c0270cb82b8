-- Last delivery date so far and days since it, per store, product and day (DuckDB).
WITH stock AS (SELECT DISTINCT * FROM inventory_daily),
marked AS (
  SELECT store_id, product_id, date,
         max(CASE WHEN received_qty > 0 THEN date END)
           OVER (PARTITION BY store_id, product_id ORDER BY date
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_restock_date
  FROM stock
)
SELECT store_id, product_id, date, last_restock_date,
       CAST(date_diff('day', last_restock_date, date) AS BIGINT) AS days_since_restock
FROM marked WHERE last_restock_date IS NOT NULL
ORDER BY store_id, product_id, date
