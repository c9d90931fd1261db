-- Every raw row of every feed. Among the rows of a key, the one with the greatest standing wins.
SELECT feed, load_date, business_key::VARCHAR AS business_key, content::VARCHAR AS content, standing
FROM (
    SELECT 'inventory', load_date,
        json_array(location_code, product_code, date_id),
        json_array(*COLUMNS(* EXCLUDE (load_date))),
        row_number() OVER (
            ORDER BY load_date NULLS FIRST, stock_quantity NULLS FIRST,
                stock_quantity_unit NULLS FIRST
        )
    FROM input_inventory
    UNION ALL
    SELECT 'location', load_date,
        json_array(location_code),
        json_array(*COLUMNS(* EXCLUDE (load_date))),
        row_number() OVER (
            ORDER BY load_date NULLS FIRST, location_desc NULLS FIRST,
                location_category_name NULLS FIRST, city NULLS FIRST, county NULLS FIRST,
                region_name NULLS FIRST, country NULLS FIRST, capacity NULLS FIRST,
                channel NULLS FIRST
        )
    FROM input_location
    UNION ALL
    SELECT 'passenger', load_date,
        json_array(date_id, region_name, direction),
        json_array(*COLUMNS(* EXCLUDE (load_date))),
        row_number() OVER (
            ORDER BY load_date NULLS FIRST, passenger_count NULLS FIRST
        )
    FROM input_passenger
    UNION ALL
    SELECT 'price', load_date,
        json_array(product_code, channel, location_code, start_date_id, end_date_id,
            update_date_id),
        json_array(*COLUMNS(* EXCLUDE (load_date))),
        row_number() OVER (
            ORDER BY load_date NULLS FIRST, price_type NULLS FIRST, price NULLS FIRST,
                currency NULLS FIRST, price_unit NULLS FIRST
        )
    FROM input_price
    UNION ALL
    SELECT 'product', load_date,
        json_array(product_code),
        json_array(*COLUMNS(* EXCLUDE (load_date))),
        row_number() OVER (
            ORDER BY load_date NULLS FIRST, product_desc NULLS FIRST, status NULLS FIRST,
                product_brand NULLS FIRST, product_brand_type NULLS FIRST,
                create_date_id NULLS FIRST, activation_date_id NULLS FIRST,
                exit_date_id NULLS FIRST, hierarchy_1_code NULLS FIRST,
                hierarchy_2_code NULLS FIRST, hierarchy_3_code NULLS FIRST,
                hierarchy_4_code NULLS FIRST, hierarchy_1_desc NULLS FIRST,
                hierarchy_2_desc NULLS FIRST, hierarchy_3_desc NULLS FIRST,
                hierarchy_4_desc NULLS FIRST, product_year NULLS FIRST,
                limit_category_code NULLS FIRST, limit_category_desc NULLS FIRST,
                arrival_limit NULLS FIRST, arrival_unit_desc NULLS FIRST,
                departure_limit NULLS FIRST, departure_unit_desc NULLS FIRST,
                main_measure_desc NULLS FIRST, main_measure_value NULLS FIRST,
                category_code NULLS FIRST, category_name NULLS FIRST, is_delist NULLS FIRST,
                product_color NULLS FIRST, alcohol_degree NULLS FIRST, is_travelkit NULLS FIRST
        )
    FROM input_product
    UNION ALL
    SELECT 'product_market_price', load_date,
        json_array(date_id, product_code, price_location_id),
        json_array(*COLUMNS(* EXCLUDE (load_date))),
        row_number() OVER (
            ORDER BY load_date NULLS FIRST, market_price_amount NULLS FIRST
        )
    FROM input_product_market_price
    UNION ALL
    SELECT 'promotion', load_date,
        json_array(receipt_date, product_code, promotion_id, promotion_type_id, promotion_code),
        json_array(*COLUMNS(* EXCLUDE (load_date))),
        row_number() OVER (
            ORDER BY load_date NULLS FIRST, promotion_name NULLS FIRST,
                promotion_description NULLS FIRST, quantity NULLS FIRST,
                discount_amount_sales NULLS FIRST, currency_code NULLS FIRST,
                integration_type_id NULLS FIRST
        )
    FROM input_promotion
    UNION ALL
    SELECT 'sales', load_date,
        json_array(product_code, location_code, sales_date),
        json_array(*COLUMNS(* EXCLUDE (load_date))),
        row_number() OVER (
            ORDER BY load_date NULLS FIRST, sales_quantity NULLS FIRST,
                sales_quantity_unit NULLS FIRST, sales_revenue NULLS FIRST,
                purchase_amount NULLS FIRST, currency_code NULLS FIRST
        )
    FROM input_sales
    UNION ALL
    SELECT 'supplier', load_date,
        json_array(product_id, supplier_code),
        json_array(*COLUMNS(* EXCLUDE (load_date))),
        row_number() OVER (
            ORDER BY load_date NULLS FIRST, supplier_name NULLS FIRST, leadtime NULLS FIRST
        )
    FROM input_supplier
    UNION ALL
    SELECT 'employee_count', load_date,
        json_array(region_name, month_id),
        json_array(*COLUMNS(* EXCLUDE (load_date))),
        row_number() OVER (
            ORDER BY load_date NULLS FIRST, sales_staff_count NULLS FIRST
        )
    FROM input_employee_count
    UNION ALL
    SELECT 'cash_register_count', load_date,
        json_array(location_code),
        json_array(*COLUMNS(* EXCLUDE (load_date))),
        row_number() OVER (
            ORDER BY load_date NULLS FIRST, count_of_cash_register NULLS FIRST
        )
    FROM input_cash_register_count
    UNION ALL
    SELECT 'location_area', load_date,
        json_array(region_name, direction),
        json_array(*COLUMNS(* EXCLUDE (load_date))),
        row_number() OVER (
            ORDER BY load_date NULLS FIRST, store_area_m2 NULLS FIRST
        )
    FROM input_location_area
) AS stacked (feed, load_date, business_key, content, standing)
