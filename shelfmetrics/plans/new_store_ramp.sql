-- Monthly store revenue by months since opening (DuckDB).
WITH sales AS (
  SELECT * FROM sale_records
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC) = 1
), st AS (SELECT DISTINCT store_id, opened_date FROM stores WHERE opened_date IS NOT NULL)
SELECT s.store_id,
       CAST((year(s.date) * 12 + month(s.date)) - (year(st.opened_date) * 12 + month(st.opened_date)) AS BIGINT)
         AS months_since_open,
       CAST(sum(s.revenue) AS DOUBLE) AS revenue, CAST(count(*) AS BIGINT) AS sale_count
FROM sales s JOIN st ON st.store_id = s.store_id
GROUP BY 1, 2
