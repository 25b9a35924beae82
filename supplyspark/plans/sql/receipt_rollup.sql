SELECT * FROM receipt_rollup
