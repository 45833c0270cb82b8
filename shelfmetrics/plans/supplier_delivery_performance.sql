WITH stock AS (SELECT DISTINCT * FROM inventory_daily),
deliveries AS (
    SELECT store_id, product_id, date, lag(date) OVER (PARTITION BY store_id, product_id ORDER BY date) AS previous
    FROM stock WHERE received_qty > 0),
ordered AS (
    SELECT d.store_id, d.product_id, d.date, min(s.date) AS order_date
    FROM deliveries d JOIN stock s ON s.store_id = d.store_id AND s.product_id = d.product_id AND s.date < d.date
        AND (d.previous IS NULL OR s.date >= d.previous) AND s.closing_stock <= s.reorder_point
    GROUP BY ALL),
outs AS (
    SELECT o.store_id, o.product_id, o.date, count(*) AS days
    FROM ordered o JOIN stock s ON s.store_id = o.store_id AND s.product_id = o.product_id AND s.date > o.order_date AND s.date < o.date AND s.stockout_flag = 1
    GROUP BY ALL)
SELECT supplier_id, count(*) AS deliveries, avg(o.date - order_date) AS mean_wait_days, avg(lead_time_days) AS mean_lead_time_days,
    count(*) FILTER (o.date - order_date > lead_time_days) AS late_deliveries, CAST(coalesce(sum(days), 0) AS BIGINT) AS stockout_days
FROM ordered o JOIN products p USING (product_id) LEFT JOIN outs USING (store_id, product_id, date)
WHERE supplier_id IS NOT NULL AND lead_time_days IS NOT NULL
GROUP BY supplier_id
