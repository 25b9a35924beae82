SELECT * FROM silver_suppliers
