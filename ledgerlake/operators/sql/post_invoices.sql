WITH l AS (
  SELECT h.order_no AS source_order_no, l.line_no AS source_order_line_no, h.customer_id, h.salesperson_id,
         least(h.requested_delivery_date, DATE '2026-08-31') AS posting_date, l.product_id, l.warehouse_id,
         l.invoiced_quantity AS quantity, l.unit_price, round(l.invoiced_quantity * l.unit_price, 2) AS g,
         l.line_discount_pct, l.sales_order_id
  FROM u_order_line l JOIN u_order_header h ON h.sales_order_id = l.sales_order_id
  WHERE h.status = 'invoiced' AND l.invoiced_quantity > 0),
d AS (SELECT *, round(g * line_discount_pct * 0.01, 2) AS disc FROM l)
SELECT source_order_no, source_order_line_no, customer_id, salesperson_id, posting_date, product_id, warehouse_id,
       quantity, unit_price, g AS gross_line_amount, disc AS discount_amount, g - disc AS net_line_amount,
       sum(g - disc) OVER (PARTITION BY sales_order_id) AS invoice_net_amount,
       round(sum(g - disc) OVER (PARTITION BY sales_order_id) * 0.19, 2) AS invoice_tax_amount
FROM d
