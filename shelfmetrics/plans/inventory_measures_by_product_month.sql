-- Stock measures per product and month (DuckDB).
WITH stock AS (SELECT DISTINCT * FROM inventory_daily)
SELECT i.product_id, strftime(i.date, '%Y-%m') AS year_month,
       avg(i.closing_stock) AS avg_closing_stock, CAST(count(*) AS BIGINT) AS total_tracked_days,
       CAST(nullif(count_if(i.stockout_flag = 1), 0) AS BIGINT) AS stockout_days,
       nullif(count_if(i.stockout_flag = 1), 0) / count(*) AS stockout_rate,
       CAST(avg(i.closing_stock * p.unit_cost) AS DOUBLE) AS avg_inventory_value
FROM stock i LEFT JOIN products p ON p.product_id = i.product_id
GROUP BY 1, 2
