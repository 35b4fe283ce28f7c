WITH il AS (
  SELECT h.invoice_no, l.line_no, l.unit_price, l.gross_line_amount, l.discount_amount
  FROM u_invoice_line l JOIN u_invoice_header h ON h.sales_invoice_id = l.sales_invoice_id),
c AS (
  SELECT m.sales_credit_memo_id, il.unit_price AS new_price, round(m.return_quantity * il.unit_price, 2) AS cg,
         il.gross_line_amount AS ig, il.discount_amount AS idisc,
         m.unit_price AS sp, m.discount_amount AS sd, m.net_credit_amount AS sn
  FROM u_credit m JOIN il ON il.invoice_no = m.original_invoice_no AND il.line_no = m.original_invoice_line_no),
d AS (SELECT *, CASE WHEN ig > 0 THEN CAST(sign(cg * idisc) * ((2 * abs(CAST(CAST(cg * idisc AS DECIMAL(38,6)) * 1000000 AS HUGEINT)) + CAST(CAST(ig AS DECIMAL(38,4)) * 10000 AS HUGEINT))
                  // (2 * CAST(CAST(ig AS DECIMAL(38,4)) * 10000 AS HUGEINT))) AS DECIMAL(38,0)) * 0.01 ELSE 0 END AS disc FROM c)
SELECT sales_credit_memo_id, new_price AS unit_price, cg AS credit_gross, disc AS discount_amount,
       cg - disc AS net_credit_amount,
       coalesce(new_price = sp AND disc = sd AND cg - disc = sn, false) AS matches_source
FROM d
