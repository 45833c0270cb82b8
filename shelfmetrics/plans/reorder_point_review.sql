-- Reorder points beside what mean demand, its spread and the lead time call for (DuckDB).
WITH stock AS (SELECT DISTINCT * FROM inventory_daily),
last AS (
  SELECT store_id, product_id, date AS last_date, reorder_point FROM stock
  QUALIFY row_number() OVER (PARTITION BY store_id, product_id ORDER BY date DESC) = 1
), demand AS (
  SELECT l.store_id, l.product_id, l.last_date, CAST(l.reorder_point AS BIGINT) AS reorder_point,
         count(*) FILTER (s.stockout_flag = 1) AS stockout_days,
         avg(s.sold_qty) FILTER (s.stockout_flag = 0) AS mean_units,
         stddev_samp(s.sold_qty) FILTER (s.stockout_flag = 0) AS std_units
  FROM last l JOIN stock s ON s.store_id = l.store_id AND s.product_id = l.product_id AND s.date > l.last_date - 90
  GROUP BY ALL
)
SELECT d.*, CASE WHEN p.lead_time_days >= 0 THEN d.mean_units * p.lead_time_days + 1.65 * d.std_units * sqrt(abs(p.lead_time_days)) END AS needed_point
FROM demand d LEFT JOIN products p USING (product_id)
