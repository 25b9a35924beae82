SELECT * FROM silver_warehouses
