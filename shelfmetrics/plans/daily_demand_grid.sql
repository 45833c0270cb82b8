-- Daily units and sale counts for every store-product between its first and last sale (DuckDB).
WITH sales AS (
  SELECT * FROM sale_records
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC) = 1
), daily AS (
  SELECT store_id, product_id, date, sum(quantity) AS units, count(*) AS n FROM sales GROUP BY 1, 2, 3
), spans AS (SELECT store_id, product_id, min(date) AS lo, max(date) AS hi FROM daily GROUP BY 1, 2),
spine AS (
  SELECT store_id, product_id, CAST(d AS DATE) AS date FROM spans, generate_series(lo, hi, INTERVAL 1 DAY) t(d)
)
SELECT sp.store_id, sp.product_id, sp.date, CAST(coalesce(d.units, 0) AS BIGINT) AS units,
       CAST(coalesce(d.n, 0) AS BIGINT) AS sale_count
FROM spine sp LEFT JOIN daily d USING (store_id, product_id, date)
