WITH e AS (
  SELECT document_type, document_no, document_line_no, entry_type, count(*) AS n, sum(quantity) AS q, sum(cost_amount_actual) AS c
  FROM {{post_ledger_from_documents}} GROUP BY ALL),
p AS (
  SELECT l.document_type, l.document_no, l.document_line_no, l.entry_type, count(*) AS n, sum(l.quantity) AS q, coalesce(sum(v.cost), 0) AS c
  FROM u_ledger l LEFT JOIN movement_cost v USING (inventory_ledger_entry_id) GROUP BY ALL),
j AS (
  SELECT document_type, document_no, document_line_no, entry_type, coalesce(e.n, 0) AS expected_entries, coalesce(p.n, 0) AS posted_entries,
         coalesce(e.q, 0) AS expected_quantity, coalesce(p.q, 0) AS posted_quantity, coalesce(e.c, 0) AS expected_cost, coalesce(p.c, 0) AS posted_cost
  FROM e FULL JOIN p USING (document_type, document_no, document_line_no, entry_type))
SELECT * FROM (
  SELECT document_type, document_no, document_line_no, entry_type,
         CASE WHEN posted_entries = 0 THEN 'not_posted' WHEN expected_entries = 0 THEN 'no_document' WHEN expected_entries <> posted_entries THEN 'entry_count'
              WHEN abs(expected_quantity - posted_quantity) > 0.000001 THEN 'quantity' WHEN abs(expected_cost - posted_cost) > 0.02 THEN 'cost' END AS issue,
         expected_entries, posted_entries, expected_quantity, posted_quantity, expected_cost, posted_cost
  FROM j)
WHERE issue IS NOT NULL
