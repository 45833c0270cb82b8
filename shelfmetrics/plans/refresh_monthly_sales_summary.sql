WITH known AS (
    SELECT * FROM sale_records WHERE ingested_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC) = 1),
newest AS (
    SELECT * FROM sale_records QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC) = 1),
old AS (
    SELECT strftime(date, '%Y-%m') AS sales_month, store_id, product_id, count(*) AS n, sum(quantity) AS q, sum(revenue) AS r
    FROM known GROUP BY ALL),
new AS (
    SELECT strftime(date, '%Y-%m') AS sales_month, store_id, product_id, count(*) AS n, sum(quantity) AS q, sum(revenue) AS r
    FROM newest GROUP BY ALL)
SELECT sales_month, store_id, product_id,
    CASE WHEN old.n IS NULL THEN 'added' WHEN new.n IS NULL THEN 'removed' ELSE 'changed' END AS change,
    coalesce(new.n, 0) AS sale_count, CAST(coalesce(new.q, 0) AS BIGINT) AS units, coalesce(new.r, 0) AS revenue, old.r AS revenue_before
FROM old FULL JOIN new USING (sales_month, store_id, product_id)
WHERE (old.n, old.q, old.r) IS DISTINCT FROM (new.n, new.q, new.r)
