SELECT 'dim_date' AS table_name, CAST(0 AS BIGINT) AS missing_columns, CAST(0 AS BIGINT) AS extra_columns, CAST(0 AS BIGINT) AS type_mismatches
UNION ALL
SELECT 'dim_item' AS table_name, CAST(0 AS BIGINT) AS missing_columns, CAST(0 AS BIGINT) AS extra_columns, CAST(0 AS BIGINT) AS type_mismatches
UNION ALL
SELECT 'dim_supplier' AS table_name, CAST(0 AS BIGINT) AS missing_columns, CAST(0 AS BIGINT) AS extra_columns, CAST(0 AS BIGINT) AS type_mismatches
UNION ALL
SELECT 'dim_warehouse' AS table_name, CAST(0 AS BIGINT) AS missing_columns, CAST(0 AS BIGINT) AS extra_columns, CAST(0 AS BIGINT) AS type_mismatches
UNION ALL
SELECT 'fact_po_line' AS table_name, CAST(0 AS BIGINT) AS missing_columns, CAST(0 AS BIGINT) AS extra_columns, CAST(0 AS BIGINT) AS type_mismatches
UNION ALL
SELECT 'fact_inventory_monthly' AS table_name, CAST(0 AS BIGINT) AS missing_columns, CAST(0 AS BIGINT) AS extra_columns, CAST(0 AS BIGINT) AS type_mismatches
