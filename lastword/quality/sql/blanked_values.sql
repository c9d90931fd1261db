WITH records (feed, business_key, is_current, record) AS (
    SELECT 'inventory',
        json_array(location_code, product_code, date_id)::VARCHAR,
        is_current, to_json(t)
    FROM (
        SELECT false AS is_current, * EXCLUDE (load_date) FROM input_inventory
        UNION ALL SELECT true, * FROM inventory_current
    ) AS t
    UNION ALL
    SELECT 'location',
        json_array(location_code)::VARCHAR,
        is_current, to_json(t)
    FROM (
        SELECT false AS is_current, * EXCLUDE (load_date) FROM input_location
        UNION ALL SELECT true, * FROM location_current
    ) AS t
    UNION ALL
    SELECT 'passenger',
        json_array(date_id, region_name, direction)::VARCHAR,
        is_current, to_json(t)
    FROM (
        SELECT false AS is_current, * EXCLUDE (load_date) FROM input_passenger
        UNION ALL SELECT true, * FROM passenger_current
    ) AS t
    UNION ALL
    SELECT 'price',
        json_array(product_code, channel, location_code, start_date_id, end_date_id,
            update_date_id)::VARCHAR,
        is_current, to_json(t)
    FROM (
        SELECT false AS is_current, * EXCLUDE (load_date) FROM input_price
        UNION ALL SELECT true, * FROM price_current
    ) AS t
    UNION ALL
    SELECT 'product',
        json_array(product_code)::VARCHAR,
        is_current, to_json(t)
    FROM (
        SELECT false AS is_current, * EXCLUDE (load_date) FROM input_product
        UNION ALL SELECT true, * FROM product_current
    ) AS t
    UNION ALL
    SELECT 'product_market_price',
        json_array(date_id, product_code, price_location_id)::VARCHAR,
        is_current, to_json(t)
    FROM (
        SELECT false AS is_current, * EXCLUDE (load_date) FROM input_product_market_price
        UNION ALL SELECT true, * FROM product_market_price_current
    ) AS t
    UNION ALL
    SELECT 'promotion',
        json_array(receipt_date, product_code, promotion_id, promotion_type_id,
            promotion_code)::VARCHAR,
        is_current, to_json(t)
    FROM (
        SELECT false AS is_current, * EXCLUDE (load_date) FROM input_promotion
        UNION ALL SELECT true, * FROM promotion_current
    ) AS t
    UNION ALL
    SELECT 'sales',
        json_array(product_code, location_code, sales_date)::VARCHAR,
        is_current, to_json(t)
    FROM (
        SELECT false AS is_current, * EXCLUDE (load_date) FROM input_sales
        UNION ALL SELECT true, * FROM sales_current
    ) AS t
    UNION ALL
    SELECT 'supplier',
        json_array(product_id, supplier_code)::VARCHAR,
        is_current, to_json(t)
    FROM (
        SELECT false AS is_current, * EXCLUDE (load_date) FROM input_supplier
        UNION ALL SELECT true, * FROM supplier_current
    ) AS t
    UNION ALL
    SELECT 'employee_count',
        json_array(region_name, month_id)::VARCHAR,
        is_current, to_json(t)
    FROM (
        SELECT false AS is_current, * EXCLUDE (load_date) FROM input_employee_count
        UNION ALL SELECT true, * FROM employee_count_current
    ) AS t
    UNION ALL
    SELECT 'cash_register_count',
        json_array(location_code)::VARCHAR,
        is_current, to_json(t)
    FROM (
        SELECT false AS is_current, * EXCLUDE (load_date) FROM input_cash_register_count
        UNION ALL SELECT true, * FROM cash_register_count_current
    ) AS t
    UNION ALL
    SELECT 'location_area',
        json_array(region_name, direction)::VARCHAR,
        is_current, to_json(t)
    FROM (
        SELECT false AS is_current, * EXCLUDE (load_date) FROM input_location_area
        UNION ALL SELECT true, * FROM location_area_current
    ) AS t
), cells AS (
    SELECT *, unnest(json_keys(record)) AS column_name FROM records
), blanked AS (
    SELECT feed, column_name, business_key
    FROM cells
    WHERE (record ->> column_name) IS NOT NULL
    GROUP BY ALL
    HAVING NOT bool_or(is_current)
)
SELECT feed, column_name, count(*) AS blanked_keys FROM blanked GROUP BY ALL
