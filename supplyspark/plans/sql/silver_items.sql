SELECT * FROM silver_items
