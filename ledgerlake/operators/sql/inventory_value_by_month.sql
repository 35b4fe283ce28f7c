WITH m AS (
  SELECT w.warehouse_id, strftime(d.full_date, '%Y-%m') AS year_month,
         coalesce(sum(quantity_signed) FILTER (WHERE quantity_signed > 0), 0) AS receipts_quantity,
         coalesce(sum(-quantity_signed) FILTER (WHERE quantity_signed < 0), 0) AS issues_quantity,
         sum(quantity_signed) AS net_quantity, sum(inventory_value_movement_signed) AS value_movement
  FROM fact_inventory_movement f JOIN dim_warehouse w USING (warehouse_key) JOIN dim_date d USING (date_key)
  GROUP BY ALL)
SELECT *, sum(net_quantity) OVER (PARTITION BY warehouse_id ORDER BY year_month) AS closing_quantity,
       sum(value_movement) OVER (PARTITION BY warehouse_id ORDER BY year_month) AS closing_value
FROM m
