SELECT * FROM silver_receipts_quarantine
