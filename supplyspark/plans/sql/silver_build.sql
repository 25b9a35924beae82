SELECT 'silver_items' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM silver_items
UNION ALL
SELECT 'silver_suppliers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM silver_suppliers
UNION ALL
SELECT 'silver_warehouses' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM silver_warehouses
UNION ALL
SELECT 'silver_purchase_orders' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM silver_purchase_orders
UNION ALL
SELECT 'silver_goods_receipts' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM silver_goods_receipts
UNION ALL
SELECT 'silver_receipts_quarantine' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM silver_receipts_quarantine
UNION ALL
SELECT 'silver_stock_issues' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM silver_stock_issues
