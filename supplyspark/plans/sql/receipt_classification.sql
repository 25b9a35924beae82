SELECT receipt_id, receipt_ts, warehouse, po_ref.number AS po_number, po_ref.line AS po_line,
       qty, _source_file, reason
FROM classified_receipts
