WITH l AS (
  SELECT o.*, greatest(coalesce(b.on_hand_quantity, 0), 0) AS stock,
         coalesce(sum(o.outstanding_quantity) OVER (PARTITION BY o.product_id, o.warehouse_id ORDER BY promised_delivery_date, sales_order_line_id
                                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM stg_order_line o LEFT JOIN balance b ON b.product_id = o.product_id AND b.warehouse_id = o.warehouse_id
  WHERE o.outstanding_quantity > 0),
g AS (SELECT *, greatest(least(outstanding_quantity, stock - before), 0) AS given FROM l)
SELECT sales_order_line_id, order_no, customer_id, product_id, warehouse_id, promised_delivery_date, outstanding_quantity,
       given AS allocated_quantity, outstanding_quantity - given AS shortage_quantity,
       CASE WHEN given = outstanding_quantity THEN 'full' WHEN given = 0 THEN 'none' ELSE 'partial' END AS coverage
FROM g
