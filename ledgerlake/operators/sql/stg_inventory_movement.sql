SELECT inventory_ledger_entry_id, entry_no, product_id, warehouse_id, posting_date, entry_type,
       quantity AS quantity_signed, remaining_quantity, document_type, document_no, document_line_no,
       source_entity_type, source_entity_id, transfer_pair_id
FROM u_ledger
