SELECT * FROM input_inventory
WHERE load_date IS NULL OR load_date < '2024-07-01'
QUALIFY row_number() OVER (
    PARTITION BY location_code, product_code, date_id
    ORDER BY load_date DESC NULLS LAST, stock_quantity DESC NULLS LAST,
        stock_quantity_unit DESC NULLS LAST
) = 1
UNION
SELECT * FROM input_inventory WHERE load_date >= '2024-07-01'
