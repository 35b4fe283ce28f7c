WITH r AS (
  SELECT *, lower(trim(line_status)) = 'invoiced' AS inv, round(ordered_quantity * unit_price, 2) AS g FROM u_order_line),
p AS (
  SELECT *, round(g * line_discount_pct * 0.01, 2) AS d FROM r)
SELECT sales_order_line_id, g AS gross_amount, d AS line_discount_amount, g - d AS net_line_amount,
       CASE WHEN inv THEN ordered_quantity ELSE 0 END AS shipped_quantity,
       CASE WHEN inv THEN ordered_quantity ELSE 0 END AS invoiced_quantity,
       CASE WHEN inv THEN 0 ELSE ordered_quantity END AS outstanding_quantity,
       CASE WHEN inv THEN 'invoiced' ELSE 'open' END AS line_status,
       coalesce(d = line_discount_amount AND g - d = net_line_amount
                AND (CASE WHEN inv THEN ordered_quantity ELSE 0 END) = shipped_quantity
                AND (CASE WHEN inv THEN ordered_quantity ELSE 0 END) = invoiced_quantity
                AND (CASE WHEN inv THEN 0 ELSE ordered_quantity END) = outstanding_quantity, false) AS matches_source
FROM p
