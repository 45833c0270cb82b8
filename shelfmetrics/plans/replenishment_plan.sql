WITH latest AS (
    SELECT *, closing_stock - reorder_point - 1 AS balance FROM inventory_daily
    QUALIFY row_number() OVER (PARTITION BY store_id, product_id ORDER BY date DESC) = 1),
spare AS (SELECT product_id, sum(balance) AS units FROM latest WHERE balance > 0 GROUP BY product_id),
needs AS (
    SELECT *, -balance AS need, sum(-balance) OVER (PARTITION BY product_id ORDER BY balance, store_id ROWS UNBOUNDED PRECEDING) + balance AS served_before
    FROM latest WHERE balance < 0),
met AS (
    SELECT n.*, greatest(0, least(need, coalesce(s.units, 0) - served_before)) AS moved FROM needs n LEFT JOIN spare s USING (product_id)),
ordered AS (
    SELECT *, CASE WHEN moved < need THEN greatest(need - moved, coalesce(reorder_qty, 0)) ELSE 0 END AS bought FROM met)
SELECT store_id, product_id, date AS snapshot_date, CAST(need AS BIGINT) AS need_units, CAST(moved AS BIGINT) AS transfer_units,
    CAST(bought AS BIGINT) AS order_units, supplier_id, CAST(bought AS BIGINT) * unit_cost AS order_cost,
    CASE WHEN bought > 0 THEN CAST(date + CAST(lead_time_days AS INTEGER) AS DATE) END AS expected_arrival
FROM ordered JOIN products USING (product_id)
