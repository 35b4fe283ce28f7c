WITH legs AS (
  SELECT * FROM u_ledger WHERE entry_type IN ('transfer_out', 'transfer_in') AND transfer_pair_id IS NOT NULL),
outs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transfer_pair_id ORDER BY entry_no) rn FROM legs WHERE entry_type = 'transfer_out') WHERE rn = 1),
ins AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transfer_pair_id ORDER BY entry_no) rn FROM legs WHERE entry_type = 'transfer_in') WHERE rn = 1),
pairs AS (SELECT transfer_pair_id, count(*) AS leg_count FROM legs GROUP BY ALL)
SELECT p.transfer_pair_id, coalesce(o.document_no, i.document_no) AS transfer_no,
       coalesce(o.document_line_no, i.document_line_no) AS line_no, coalesce(o.product_id, i.product_id) AS product_id,
       coalesce(o.posting_date, i.posting_date) AS posting_date, o.warehouse_id AS from_warehouse_id,
       i.warehouse_id AS to_warehouse_id,
       CAST(CASE WHEN o.transfer_pair_id IS NOT NULL THEN -o.quantity ELSE i.quantity END AS DECIMAL(38,4)) AS quantity,
       p.leg_count
FROM pairs p LEFT JOIN outs o ON o.transfer_pair_id = p.transfer_pair_id
LEFT JOIN ins i ON i.transfer_pair_id = p.transfer_pair_id
