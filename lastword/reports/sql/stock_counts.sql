SELECT location_code, product_code, day, stock_quantity AS stock
FROM inventory_current JOIN valid_days ON id = date_id
WHERE location_code IS NOT NULL AND product_code IS NOT NULL AND stock_quantity IS NOT NULL
