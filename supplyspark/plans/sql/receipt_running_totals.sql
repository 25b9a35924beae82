WITH u AS (
    SELECT po_number, po_line, any_value(ordered_qty) AS ordered_qty, any_value(promised_date) AS promised_date
    FROM silver_purchase_orders GROUP BY po_number, po_line HAVING count(*) = 1),
r AS (
    SELECT g.*, u.ordered_qty, u.promised_date,
           sum(g.received_qty) OVER (PARTITION BY g.po_number, g.po_line ORDER BY g.receipt_ts, g.receipt_id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
    FROM silver_goods_receipts AS g JOIN u USING (po_number, po_line))
SELECT receipt_id, po_number, po_line, receipt_ts, received_qty, CAST(cum AS BIGINT) AS cumulative_qty, ordered_qty,
       CASE WHEN cum >= ordered_qty AND (cum - received_qty < ordered_qty OR cum - received_qty = 0) THEN 1 ELSE 0 END
           AS completes_line,
       CASE WHEN receipt_date <= promised_date THEN 1 ELSE 0 END AS on_or_before_promise
FROM r
