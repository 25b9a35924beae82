SELECT _source_file, CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS accepted,
       CAST(count(*) FILTER (WHERE reason = 'duplicate_receipt_id') AS BIGINT) AS duplicate_receipt_id,
       CAST(count(*) FILTER (WHERE reason = 'non_positive_qty') AS BIGINT) AS non_positive_qty,
       CAST(count(*) FILTER (WHERE reason = 'unknown_po_line') AS BIGINT) AS unknown_po_line,
       CAST(count(*) FILTER (WHERE reason = 'other') AS BIGINT) AS other
FROM classified_receipts GROUP BY _source_file
