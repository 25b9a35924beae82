SELECT * FROM monthly_movements
