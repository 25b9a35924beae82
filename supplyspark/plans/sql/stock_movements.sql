SELECT item_code, warehouse_code, year_month, CAST(qty_in AS INTEGER) AS qty_in, CAST(qty_out AS INTEGER) AS qty_out FROM stock_movements
