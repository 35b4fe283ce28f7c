SELECT 'invoice' AS document_type, h.invoice_no AS document_no, coalesce(s.n, 0) AS line_count,
       CAST(coalesce(s.net, 0) AS DECIMAL(38,4)) AS net_amount, round(coalesce(s.net, 0) * 0.19, 2) AS tax_amount,
       h.total_net_amount AS stored_net_amount, h.total_net_amount - coalesce(s.net, 0) AS net_gap
FROM u_invoice_header h
LEFT JOIN (SELECT sales_invoice_id, count(*) AS n, sum(net_line_amount) AS net FROM u_invoice_line GROUP BY ALL) s
       ON s.sales_invoice_id = h.sales_invoice_id
UNION ALL
SELECT 'credit_memo', credit_memo_no, 1, net_credit_amount, NULL, total_net_amount, total_net_amount - net_credit_amount
FROM u_credit
