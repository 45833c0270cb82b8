-- Per-store COGS, stock value, turnover, days of supply and sell-through (DuckDB).
WITH sales AS (
  SELECT * FROM sale_records
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC) = 1
), stock AS (SELECT DISTINCT * FROM inventory_daily),
s_side AS (
  SELECT s.store_id, sum(s.quantity) AS units, sum(s.quantity * p.unit_cost) AS cogs, count(DISTINCT s.date) AS sale_days
  FROM sales s LEFT JOIN products p ON p.product_id = s.product_id AND p.unit_cost IS NOT NULL GROUP BY 1
), i_side AS (
  SELECT i.store_id, avg(i.closing_stock) AS avg_closing_stock,
         CAST(avg(i.closing_stock * p.unit_cost) AS DOUBLE) AS avg_inventory_value
  FROM stock i LEFT JOIN products p ON p.product_id = i.product_id AND p.unit_cost IS NOT NULL GROUP BY 1
), j AS (
  SELECT coalesce(a.store_id, b.store_id) AS store_id, a.units, CAST(a.cogs AS DOUBLE) AS cogs, a.sale_days,
         b.avg_closing_stock, b.avg_inventory_value
  FROM s_side a FULL JOIN i_side b ON a.store_id = b.store_id
)
SELECT store_id, cogs AS total_cogs, avg_inventory_value,
       CASE WHEN avg_inventory_value <> 0 THEN cogs / avg_inventory_value END AS inventory_turnover_ratio,
       CASE WHEN sale_days <> 0 AND units <> 0 THEN avg_closing_stock / (units / sale_days) END AS days_of_supply,
       CASE WHEN units + coalesce(avg_closing_stock, 0) <> 0 THEN units / (units + coalesce(avg_closing_stock, 0)) END
         AS sell_through_rate
FROM j
