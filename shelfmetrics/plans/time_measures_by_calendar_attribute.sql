WITH current AS (
    SELECT date, revenue FROM sale_records
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC) = 1),
daily AS (SELECT date, sum(revenue) AS revenue FROM current GROUP BY date),
days AS (SELECT CAST(d AS DATE) AS date FROM generate_series(DATE '2025-01-15', DATE '2025-05-15', INTERVAL 1 DAY) AS t(d)),
chosen AS (
    SELECT 'day_of_week' AS attribute, dayname(date) AS value, date FROM days
    UNION ALL SELECT 'is_weekend', CASE WHEN isodow(date) > 5 THEN 'true' ELSE 'false' END, date FROM days
    UNION ALL SELECT 'date_key', strftime(date, '%Y%m%d'), date FROM days),
keys AS (SELECT attribute, value, max(date) AS last_date FROM chosen GROUP BY ALL),
result AS (
    SELECT attribute, value,
        (SELECT sum(revenue) FROM daily WHERE date IN (SELECT date FROM chosen c WHERE c.attribute = k.attribute AND c.value = k.value)) AS total,
        (SELECT sum(revenue) FROM daily WHERE date IN (SELECT CAST(date - INTERVAL 1 MONTH AS DATE) FROM chosen c WHERE c.attribute = k.attribute AND c.value = k.value)) AS month,
        (SELECT sum(revenue) FROM daily WHERE date IN (SELECT CAST(date - INTERVAL 12 MONTH AS DATE) FROM chosen c WHERE c.attribute = k.attribute AND c.value = k.value)) AS year,
        (SELECT sum(revenue) FROM daily WHERE date BETWEEN DATE '2025-01-15' AND k.last_date) AS running
    FROM keys k)
SELECT attribute, value, CAST(total AS DOUBLE) AS total_revenue,
    CAST(month AS DOUBLE) AS revenue_prior_month, CAST(coalesce(total, 0) - month AS DOUBLE) / nullif(CAST(month AS DOUBLE), 0) AS revenue_mom_pct,
    CAST(year AS DOUBLE) AS revenue_prior_year, CAST(coalesce(total, 0) - year AS DOUBLE) / nullif(CAST(year AS DOUBLE), 0) AS revenue_yoy_pct,
    CAST(running AS DOUBLE) AS running_total_revenue
FROM result
