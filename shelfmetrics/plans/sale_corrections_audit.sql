-- Sales received in more than one distinct version (DuckDB).
WITH v AS (SELECT DISTINCT * FROM sale_records),
per AS (
  SELECT sale_id, count(*) AS versions, min(ingested_at) AS fi, max(ingested_at) AS li,
         arg_min(quantity, ingested_at) AS fq, arg_max(quantity, ingested_at) AS lq,
         arg_min(revenue, ingested_at) AS fr, arg_max(revenue, ingested_at) AS lr
  FROM v GROUP BY 1
)
SELECT sale_id, CAST(versions AS BIGINT) AS versions, fi AS first_ingested_at, li AS last_ingested_at,
       CAST(fq AS BIGINT) AS first_quantity, CAST(lq AS BIGINT) AS last_quantity,
       CAST(fr AS DECIMAL(18,2)) AS first_revenue, CAST(lr AS DECIMAL(18,2)) AS last_revenue,
       CAST(lr - fr AS DECIMAL(18,2)) AS revenue_change
FROM per WHERE versions > 1
