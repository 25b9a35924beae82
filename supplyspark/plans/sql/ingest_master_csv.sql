SELECT 'bronze_items' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM item_master
UNION ALL
SELECT 'bronze_suppliers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM supplier_master
UNION ALL
SELECT 'bronze_warehouses' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM warehouse_master
