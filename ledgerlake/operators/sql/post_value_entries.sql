SELECT 'sales_invoice' AS document_type, h.invoice_no AS document_no, l.line_no AS document_line_no, 'sale' AS entry_type,
       round(l.quantity * p.standard_unit_cost, 2) AS cost_amount_actual, l.net_line_amount AS sales_amount_actual,
       l.discount_amount AS discount_amount
FROM u_invoice_line l JOIN u_invoice_header h ON h.sales_invoice_id = l.sales_invoice_id
JOIN u_product p ON p.product_id = l.product_id
UNION ALL
SELECT 'sales_credit_memo', c.credit_memo_no, c.line_no, 'sales_return',
       -round(c.return_quantity * p.standard_unit_cost, 2), -c.net_credit_amount, -c.discount_amount
FROM u_credit c JOIN u_product p ON p.product_id = c.product_id
WHERE c.original_invoice_no IN (SELECT invoice_no FROM u_invoice_header)
