SELECT * FROM silver_purchase_orders
