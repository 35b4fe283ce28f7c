SELECT v.*, l.product_id, l.warehouse_id
FROM u_value v JOIN u_ledger l ON l.inventory_ledger_entry_id = v.inventory_ledger_entry_id
