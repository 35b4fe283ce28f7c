WITH e AS (SELECT * FROM u_ledger WHERE posting_date <= DATE '2026-08-31'),
s AS (SELECT product_id, warehouse_id, sum(quantity) AS stock FROM e GROUP BY ALL),
i AS (
  SELECT e.*, stock, coalesce(sum(quantity) OVER (PARTITION BY product_id, warehouse_id ORDER BY posting_date DESC, entry_no DESC, inventory_ledger_entry_id DESC
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS newer
  FROM e JOIN s USING (product_id, warehouse_id) WHERE quantity > 0)
SELECT i.inventory_ledger_entry_id, i.product_id, i.warehouse_id, i.posting_date, i.entry_type, least(quantity, stock - newer) AS remaining_quantity,
       DATE '2026-08-31' - i.posting_date AS age_days, round(least(quantity, stock - newer) * p.standard_unit_cost, 4) AS remaining_value
FROM i LEFT JOIN u_product p ON p.product_id = i.product_id
WHERE stock > newer
