SELECT * FROM silver_goods_receipts
