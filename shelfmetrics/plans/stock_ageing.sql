WITH days AS (SELECT DISTINCT date, store_id, product_id, closing_stock, received_qty FROM inventory_daily),
latest AS (
    SELECT store_id, product_id, max(date) AS snapshot_date, arg_max(closing_stock, date) AS on_hand FROM days
    GROUP BY store_id, product_id HAVING arg_max(closing_stock, date) > 0),
deliveries AS (
    SELECT store_id, product_id, date, received_qty, sum(received_qty) OVER (PARTITION BY store_id, product_id ORDER BY date DESC) AS upto
    FROM days WHERE received_qty > 0),
parts AS (
    SELECT store_id, product_id, date AS received_date, snapshot_date, least(received_qty, on_hand - (upto - received_qty)) AS units
    FROM latest JOIN deliveries USING (store_id, product_id)
    UNION ALL
    SELECT store_id, product_id, NULL, any_value(snapshot_date), any_value(on_hand) - coalesce(sum(received_qty), 0)
    FROM latest LEFT JOIN deliveries USING (store_id, product_id) GROUP BY store_id, product_id)
SELECT store_id, product_id, received_date, snapshot_date, CAST(units AS BIGINT) AS units,
    CAST(snapshot_date - received_date AS BIGINT) AS age_days, CAST(units AS BIGINT) * unit_cost AS stock_value
FROM parts LEFT JOIN products USING (product_id) WHERE units > 0
