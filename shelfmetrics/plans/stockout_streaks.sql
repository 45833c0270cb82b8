-- Longest run of consecutive stockout days per store-product (DuckDB).
WITH stock AS (SELECT DISTINCT * FROM inventory_daily),
f AS (
  SELECT store_id, product_id, date,
         date_diff('day', DATE '1970-01-01', date) - dense_rank() OVER (PARTITION BY store_id, product_id ORDER BY date) AS island
  FROM stock WHERE stockout_flag = 1
), runs AS (
  SELECT store_id, product_id, island, count(*) AS n, count(DISTINCT date) AS len, min(date) AS s, max(date) AS e
  FROM f GROUP BY 1, 2, 3
), best AS (
  SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY store_id, product_id ORDER BY len DESC, s) = 1
)
SELECT b.store_id, b.product_id, CAST((SELECT sum(n) FROM runs r WHERE r.store_id = b.store_id AND r.product_id = b.product_id) AS BIGINT)
         AS stockout_days,
       CAST(b.len AS BIGINT) AS longest_streak, b.s AS streak_start, b.e AS streak_end
FROM best b
