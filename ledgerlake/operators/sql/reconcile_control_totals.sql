WITH t AS (
  SELECT (SELECT sum(net_sales_signed) FROM stg_doc) AS stg_net,
         (SELECT sum(net_line_amount) FROM u_invoice_line) - (SELECT coalesce(sum(net_credit_amount), 0) FROM u_credit) AS raw_net,
         (SELECT sum(net_sales_signed) FROM fact_sales) AS fact_net,
         (SELECT sum(cogs_signed) FROM fact_sales) AS fact_cogs,
         (SELECT sum(cost_amount_actual) FROM u_value WHERE document_type IN ('sales_invoice', 'sales_credit_memo')) AS value_cogs,
         (SELECT sum(ordered_quantity) FROM fact_sales_order) AS fo_q, (SELECT sum(ordered_quantity) FROM stg_order_line) AS so_q,
         (SELECT sum(quantity_signed) FROM fact_inventory_movement) AS fm_q, (SELECT sum(quantity) FROM u_ledger) AS sm_q,
         (SELECT sum(on_hand_quantity) FROM fact_inventory_snapshot) AS fs_q, (SELECT sum(on_hand_quantity) FROM balance) AS sb_q)
SELECT 'stg_net_sales' AS check_name, abs(stg_net - raw_net) <= 0.02 AS passed, CAST(abs(stg_net - raw_net) AS DOUBLE) AS measured FROM t
UNION ALL SELECT 'dw_fact_sales_net', abs(fact_net - stg_net) <= 0.02, CAST(abs(fact_net - stg_net) AS DOUBLE) FROM t
UNION ALL SELECT 'dw_fact_sales_cogs', abs(fact_cogs - value_cogs) <= 0.02, CAST(abs(fact_cogs - value_cogs) AS DOUBLE) FROM t
UNION ALL SELECT 'dw_fact_sales_order_quantity', abs(fo_q - so_q) <= 1e-6, CAST(abs(fo_q - so_q) AS DOUBLE) FROM t
UNION ALL SELECT 'dw_fact_inventory_movement_quantity', abs(fm_q - sm_q) <= 1e-6, CAST(abs(fm_q - sm_q) AS DOUBLE) FROM t
UNION ALL SELECT 'dw_fact_inventory_snapshot_on_hand', abs(fs_q - sb_q) <= 1e-6, CAST(abs(fs_q - sb_q) AS DOUBLE) FROM t
