WITH days AS (SELECT DISTINCT date, store_id, product_id FROM inventory_daily),
current AS (SELECT * FROM sale_records QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC) = 1),
earned AS (SELECT product_id, sum(revenue) AS revenue FROM current GROUP BY product_id),
rated AS (
    SELECT product_id, count(DISTINCT store_id) AS carrying_stores, coalesce(CAST(any_value(revenue) AS DOUBLE), 0) / count(*) AS daily_revenue
    FROM days SEMI JOIN products USING (product_id) LEFT JOIN earned USING (product_id) GROUP BY product_id),
lacking AS (
    SELECT s.store_id, r.* FROM (SELECT DISTINCT store_id FROM days) s CROSS JOIN rated r
    WHERE NOT EXISTS (SELECT 1 FROM days d WHERE d.store_id = s.store_id AND d.product_id = r.product_id))
SELECT store_id, CAST(row_number() OVER (PARTITION BY store_id ORDER BY daily_revenue DESC, product_id) AS INTEGER) AS gap_rank,
    product_id, carrying_stores, daily_revenue
FROM lacking QUALIFY gap_rank <= 10
