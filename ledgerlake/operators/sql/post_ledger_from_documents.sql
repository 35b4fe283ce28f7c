WITH m AS (
  SELECT 'sale' AS entry_type, l.sales_invoice_line_id AS source_entity_id, 'sales_invoice' AS document_type, h.invoice_no AS document_no, l.line_no AS document_line_no,
         h.posting_date, l.product_id, l.warehouse_id, -l.quantity AS quantity, CAST(NULL AS VARCHAR) AS transfer_pair_id, l.quantity AS valued,
         CAST(NULL AS DECIMAL(18,4)) AS unit_cost, l.net_line_amount AS sales, l.discount_amount AS discount
  FROM u_invoice_line l JOIN u_invoice_header h ON h.sales_invoice_id = l.sales_invoice_id
  UNION ALL
  SELECT 'sales_return', c.sales_credit_memo_id, 'sales_credit_memo', c.credit_memo_no, c.line_no, c.posting_date, c.product_id, c.warehouse_id,
         CASE WHEN lower(trim(c.disposition)) = 'restock' THEN c.return_quantity ELSE 0 END, NULL, -c.return_quantity, NULL, -c.net_credit_amount, -c.discount_amount
  FROM u_credit c WHERE c.original_invoice_no IN (SELECT invoice_no FROM u_invoice_header)
  UNION ALL
  SELECT 'purchase_receipt', l.purchase_receipt_line_id, 'purchase_receipt', h.receipt_no, l.line_no, h.posting_date, l.product_id, h.warehouse_id,
         l.quantity, NULL, l.quantity, l.unit_cost, 0, 0
  FROM (SELECT DISTINCT * FROM purchase_receipt_line) l JOIN purchase_receipt_header h USING (purchase_receipt_id)
  UNION ALL
  SELECT leg.kind, t.transfer_line_id, 'warehouse_transfer', t.transfer_no, t.line_no, t.posting_date, t.product_id,
         CASE WHEN leg.sign < 0 THEN t.from_warehouse_id ELSE t.to_warehouse_id END, leg.sign * t.quantity, t.transfer_line_id, leg.sign * t.quantity, NULL, 0, 0
  FROM (SELECT DISTINCT * FROM warehouse_transfer_line) t, (VALUES ('transfer_out', -1), ('transfer_in', 1)) leg(kind, sign)
  UNION ALL
  SELECT CASE WHEN a.quantity > 0 THEN 'positive_adjustment' ELSE 'negative_adjustment' END, a.stock_adjustment_id, a.document_type, a.document_no, a.line_no,
         a.posting_date, a.product_id, a.warehouse_id, a.quantity, NULL, a.quantity, NULL, 0, 0
  FROM (SELECT DISTINCT * FROM stock_adjustment) a WHERE a.quantity > 0 OR (a.quantity < 0 AND a.document_type <> 'opening_balance'))
SELECT m.entry_type, m.source_entity_id, m.document_type, m.document_no, m.document_line_no, m.posting_date, m.product_id, m.warehouse_id, m.quantity,
       greatest(m.quantity, 0) AS remaining_quantity, m.transfer_pair_id, round(m.valued * coalesce(m.unit_cost, p.standard_unit_cost), 2) AS cost_amount_actual,
       m.sales AS sales_amount_actual, m.discount AS discount_amount
FROM m JOIN u_product p ON p.product_id = m.product_id
