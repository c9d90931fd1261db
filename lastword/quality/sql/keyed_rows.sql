-- Every raw row of every feed, with its key and its snapshot columns as text.
SELECT feed, load_date, business_key::VARCHAR AS business_key, content::VARCHAR AS content
FROM (
    SELECT 'inventory', load_date,
        json_array(location_code, product_code, date_id),
        json_array(*COLUMNS(* EXCLUDE (load_date)))
    FROM input_inventory
    UNION ALL
    SELECT 'location', load_date,
        json_array(location_code),
        json_array(*COLUMNS(* EXCLUDE (load_date)))
    FROM input_location
    UNION ALL
    SELECT 'passenger', load_date,
        json_array(date_id, region_name, direction),
        json_array(*COLUMNS(* EXCLUDE (load_date)))
    FROM input_passenger
    UNION ALL
    SELECT 'price', load_date,
        json_array(product_code, channel, location_code, start_date_id, end_date_id,
            update_date_id),
        json_array(*COLUMNS(* EXCLUDE (load_date)))
    FROM input_price
    UNION ALL
    SELECT 'product', load_date,
        json_array(product_code),
        json_array(*COLUMNS(* EXCLUDE (load_date)))
    FROM input_product
    UNION ALL
    SELECT 'product_market_price', load_date,
        json_array(date_id, product_code, price_location_id),
        json_array(*COLUMNS(* EXCLUDE (load_date)))
    FROM input_product_market_price
    UNION ALL
    SELECT 'promotion', load_date,
        json_array(receipt_date, product_code, promotion_id, promotion_type_id, promotion_code),
        json_array(*COLUMNS(* EXCLUDE (load_date)))
    FROM input_promotion
    UNION ALL
    SELECT 'sales', load_date,
        json_array(product_code, location_code, sales_date),
        json_array(*COLUMNS(* EXCLUDE (load_date)))
    FROM input_sales
    UNION ALL
    SELECT 'supplier', load_date,
        json_array(product_id, supplier_code),
        json_array(*COLUMNS(* EXCLUDE (load_date)))
    FROM input_supplier
    UNION ALL
    SELECT 'employee_count', load_date,
        json_array(region_name, month_id),
        json_array(*COLUMNS(* EXCLUDE (load_date)))
    FROM input_employee_count
    UNION ALL
    SELECT 'cash_register_count', load_date,
        json_array(location_code),
        json_array(*COLUMNS(* EXCLUDE (load_date)))
    FROM input_cash_register_count
    UNION ALL
    SELECT 'location_area', load_date,
        json_array(region_name, direction),
        json_array(*COLUMNS(* EXCLUDE (load_date)))
    FROM input_location_area
) AS stacked (feed, load_date, business_key, content)
