SELECT l.document_no AS receipt_no, l.document_line_no AS line_no, l.product_id, l.warehouse_id, l.posting_date,
       l.quantity, CAST(coalesce(c.cost, 0) AS DECIMAL(38,4)) AS receipt_cost,
       CASE WHEN l.quantity <> 0 THEN CAST(coalesce(c.cost, 0) AS DOUBLE) / CAST(l.quantity AS DOUBLE) END AS unit_cost
FROM u_ledger l
LEFT JOIN (SELECT inventory_ledger_entry_id, sum(cost_amount_actual) AS cost FROM u_value GROUP BY ALL) c
       ON c.inventory_ledger_entry_id = l.inventory_ledger_entry_id
WHERE l.entry_type = 'purchase_receipt'
