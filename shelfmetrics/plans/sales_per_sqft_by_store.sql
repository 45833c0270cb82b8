-- Revenue per square foot of each store and its rank (DuckDB).
WITH sales AS (
  SELECT * FROM sale_records
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC) = 1
), st AS (SELECT DISTINCT store_id, sqft FROM stores),
per AS (
  SELECT s.store_id, st.sqft, sum(s.revenue) AS r
  FROM sales s JOIN st ON st.store_id = s.store_id GROUP BY 1, 2
), v AS (SELECT *, CASE WHEN sqft <> 0 THEN CAST(r AS DOUBLE) / sqft END AS rps FROM per)
SELECT store_id, sqft, CAST(r AS DOUBLE) AS revenue, rps AS revenue_per_sqft,
       CAST(CASE WHEN rps IS NOT NULL THEN 1 + (SELECT count(*) FROM v v2 WHERE v2.rps > v.rps) END AS BIGINT) AS sqft_rank
FROM v
