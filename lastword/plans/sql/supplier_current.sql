SELECT * EXCLUDE (load_date)
FROM input_supplier
QUALIFY row_number() OVER (
    PARTITION BY product_id, supplier_code
    ORDER BY load_date DESC NULLS LAST, supplier_name DESC NULLS LAST, leadtime DESC NULLS LAST
) = 1
