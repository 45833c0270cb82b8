-- Company monthly revenue and growth in percent over the previous month with sales (DuckDB).
WITH sales AS (
  SELECT * FROM sale_records
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC) = 1
), monthly AS (
  SELECT strftime(date, '%Y-%m') AS sales_month, sum(revenue) AS r FROM sales GROUP BY 1
), lagged AS (
  SELECT sales_month, r, lag(r) OVER (ORDER BY sales_month) AS prior FROM monthly
)
SELECT sales_month, CAST(round(r, 2) AS DOUBLE) AS monthly_revenue,
       CAST(round(prior, 2) AS DOUBLE) AS prior_month_revenue,
       CASE WHEN prior <> 0 THEN
         sign(r - prior) * sign(prior)
         * ((abs(CAST((r - prior) * 100 AS HUGEINT)) * 20000 + abs(CAST(prior * 100 AS HUGEINT)))
            // (2 * abs(CAST(prior * 100 AS HUGEINT)))) / 100.0
       END AS mom_growth_pct
FROM lagged ORDER BY sales_month
