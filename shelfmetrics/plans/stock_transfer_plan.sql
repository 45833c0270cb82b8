WITH latest AS (
    SELECT product_id, store_id, closing_stock - reorder_point - 1 AS balance FROM inventory_daily
    QUALIFY row_number() OVER (PARTITION BY store_id, product_id ORDER BY date DESC) = 1),
needs AS (
    SELECT product_id, store_id, sum(-balance) OVER w AS upto, sum(-balance) OVER w + balance AS start
    FROM latest WHERE balance < 0 WINDOW w AS (PARTITION BY product_id ORDER BY balance, store_id ROWS UNBOUNDED PRECEDING)),
spares AS (
    SELECT product_id, store_id, sum(balance) OVER w AS upto, sum(balance) OVER w - balance AS start
    FROM latest WHERE balance > 0 WINDOW w AS (PARTITION BY product_id ORDER BY balance DESC, store_id ROWS UNBOUNDED PRECEDING))
SELECT product_id, s.store_id AS from_store_id, n.store_id AS to_store_id,
    CAST(least(n.upto, s.upto) - greatest(n.start, s.start) AS BIGINT) AS units
FROM needs n JOIN spares s USING (product_id)
WHERE least(n.upto, s.upto) > greatest(n.start, s.start)
