SELECT 'bronze_items' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM item_master
UNION ALL
SELECT 'bronze_suppliers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM supplier_master
UNION ALL
SELECT 'bronze_warehouses' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM warehouse_master
UNION ALL
SELECT 'bronze_purchase_orders' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM purchase_orders
UNION ALL
SELECT 'bronze_stock_issues' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM stock_issues
UNION ALL
SELECT 'bronze_goods_receipts' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM goods_receipts
