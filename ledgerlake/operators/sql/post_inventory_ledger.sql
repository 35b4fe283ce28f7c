SELECT 'sale' AS entry_type, 'sales_invoice' AS document_type, h.invoice_no AS document_no, l.line_no AS document_line_no,
       h.posting_date, l.product_id, l.warehouse_id, -l.quantity AS quantity, greatest(-l.quantity, 0) AS remaining_quantity
FROM u_invoice_line l JOIN u_invoice_header h ON h.sales_invoice_id = l.sales_invoice_id
UNION ALL
SELECT 'sales_return', 'sales_credit_memo', c.credit_memo_no, c.line_no, c.posting_date, c.product_id, c.warehouse_id,
       CASE WHEN lower(trim(c.disposition)) = 'restock' THEN c.return_quantity ELSE 0 END,
       greatest(CASE WHEN lower(trim(c.disposition)) = 'restock' THEN c.return_quantity ELSE 0 END, 0)
FROM u_credit c WHERE c.original_invoice_no IN (SELECT invoice_no FROM u_invoice_header)
