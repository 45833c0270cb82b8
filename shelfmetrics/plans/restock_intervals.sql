-- Deliveries and mean days between them per store-product, with lead time (DuckDB).
WITH stock AS (SELECT DISTINCT * FROM inventory_daily),
per AS (
  SELECT store_id, product_id, count_if(received_qty > 0) AS deliveries,
         min(CASE WHEN received_qty > 0 THEN date END) AS lo, max(CASE WHEN received_qty > 0 THEN date END) AS hi,
         sum(received_qty) AS received_units
  FROM stock GROUP BY 1, 2
)
SELECT per.store_id, per.product_id, CAST(deliveries AS BIGINT) AS deliveries,
       CASE WHEN deliveries >= 2 THEN date_diff('day', lo, hi) / (deliveries - 1.0) END AS mean_days_between,
       CAST(received_units AS BIGINT) AS received_units, p.lead_time_days
FROM per LEFT JOIN products p ON p.product_id = per.product_id
