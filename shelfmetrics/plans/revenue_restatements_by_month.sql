WITH months AS (SELECT DISTINCT date_trunc('month', date) AS month FROM sale_records),
last_month AS (SELECT date_trunc('month', CAST(max(ingested_at) AS TIMESTAMP)) AS month FROM sale_records),
grid AS (
    SELECT m.month, CAST(unnest(generate_series(CAST(m.month AS TIMESTAMP), CAST(l.month AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS as_of
    FROM months m CROSS JOIN last_month l),
versions AS (SELECT DISTINCT sale_id, date, revenue, CAST(ingested_at AS TIMESTAMP) AS ingested_at FROM sale_records),
spans AS (
    SELECT date_trunc('month', date) AS month, revenue, ingested_at, lead(ingested_at) OVER (PARTITION BY sale_id ORDER BY ingested_at) AS replaced_at
    FROM versions),
known AS (
    SELECT g.month, g.as_of, coalesce(sum(s.revenue), 0) AS revenue
    FROM grid g LEFT JOIN spans s ON s.month = g.month AND s.ingested_at < g.as_of + INTERVAL 1 MONTH
        AND (s.replaced_at IS NULL OR s.replaced_at >= g.as_of + INTERVAL 1 MONTH)
    GROUP BY ALL)
SELECT strftime(month, '%Y-%m') AS sales_month, strftime(as_of, '%Y-%m') AS as_of_month, CAST(revenue AS DECIMAL(38, 2)) AS known_revenue,
    CAST(revenue - lag(revenue) OVER (PARTITION BY month ORDER BY as_of) AS DECIMAL(38, 2)) AS restated
FROM known
