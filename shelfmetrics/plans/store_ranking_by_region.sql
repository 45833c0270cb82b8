-- Revenue per store and its rank within the region (DuckDB).
WITH sales AS (
  SELECT * FROM sale_records
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC) = 1
), st AS (SELECT DISTINCT * FROM stores),
per_store AS (
  SELECT st.region, st.store_id, st.store_name, sum(s.revenue) AS r
  FROM sales s JOIN st ON st.store_id = s.store_id
  GROUP BY 1, 2, 3
)
SELECT region, store_id, store_name, CAST(round(r, 2) AS DOUBLE) AS total_revenue,
       CAST(rank() OVER (PARTITION BY region ORDER BY r DESC) AS BIGINT) AS rank_in_region
FROM per_store ORDER BY region, rank_in_region, store_id
