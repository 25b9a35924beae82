SELECT t_id AS receipt_id, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT (receipt_ts, warehouse, po_ref, qty)) AS BIGINT) AS versions,
       max(qty) FILTER (WHERE copy_no = 1) AS kept_qty, max(receipt_ts) FILTER (WHERE copy_no = 1) AS kept_receipt_ts,
       CAST(count(DISTINCT _source_file) AS BIGINT) AS files
FROM numbered_receipts WHERE t_id IS NOT NULL
GROUP BY t_id HAVING count(DISTINCT (receipt_ts, warehouse, po_ref, qty)) > 1
