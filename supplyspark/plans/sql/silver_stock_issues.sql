SELECT * FROM silver_stock_issues
