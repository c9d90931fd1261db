SELECT * EXCLUDE (load_date)
FROM input_inventory
QUALIFY row_number() OVER (
    PARTITION BY location_code, product_code, date_id
    ORDER BY load_date DESC NULLS LAST, stock_quantity DESC NULLS LAST,
        stock_quantity_unit DESC NULLS LAST
) = 1
