WITH l AS (SELECT product_id, warehouse_id, sum(quantity) AS q FROM u_ledger WHERE posting_date <= DATE '2026-08-31' GROUP BY ALL),
j AS (SELECT coalesce(b.on_hand_quantity, 0) AS b, coalesce(l.q, 0) AS l, b.product_id IS NOT NULL AS has_b, l.product_id IS NOT NULL OR l.warehouse_id IS NOT NULL AS has_l
      FROM balance b FULL JOIN l ON b.product_id IS NOT DISTINCT FROM l.product_id AND b.warehouse_id IS NOT DISTINCT FROM l.warehouse_id)
SELECT 'raw_ledger_balance' AS check_name,
       coalesce(max(abs(b - l)), 0) <= 1e-6 AND count(*) FILTER (WHERE has_b) > 0 AND count(*) FILTER (WHERE has_l) > 0 AS passed,
       CAST(coalesce(max(abs(b - l)), 0) AS DOUBLE) AS measured
FROM j
