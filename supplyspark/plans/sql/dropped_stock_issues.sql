SELECT reason, CAST(count(*) AS BIGINT) AS issue_rows, CAST(sum(issued_qty) AS BIGINT) AS issued_qty
FROM (SELECT issued_qty,
             CASE WHEN issued_qty IS NULL OR issued_qty <= 0 THEN 'non_positive_qty'
                  WHEN item_code IS NULL OR item_code NOT IN (SELECT item_code FROM silver_items WHERE item_code IS NOT NULL) THEN 'unknown_item'
                  WHEN warehouse_code IS NULL OR warehouse_code NOT IN (SELECT warehouse_code FROM silver_warehouses WHERE warehouse_code IS NOT NULL) THEN 'unknown_warehouse'
             END AS reason
      FROM all_stock_issues)
WHERE reason IS NOT NULL GROUP BY reason
