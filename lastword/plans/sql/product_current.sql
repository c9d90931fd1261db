SELECT * EXCLUDE (load_date)
FROM input_product
QUALIFY row_number() OVER (
    PARTITION BY product_code
    ORDER BY load_date DESC NULLS LAST, product_desc DESC NULLS LAST, status DESC NULLS LAST,
        product_brand DESC NULLS LAST, product_brand_type DESC NULLS LAST,
        create_date_id DESC NULLS LAST, activation_date_id DESC NULLS LAST,
        exit_date_id DESC NULLS LAST, hierarchy_1_code DESC NULLS LAST,
        hierarchy_2_code DESC NULLS LAST, hierarchy_3_code DESC NULLS LAST,
        hierarchy_4_code DESC NULLS LAST, hierarchy_1_desc DESC NULLS LAST,
        hierarchy_2_desc DESC NULLS LAST, hierarchy_3_desc DESC NULLS LAST,
        hierarchy_4_desc DESC NULLS LAST, product_year DESC NULLS LAST,
        limit_category_code DESC NULLS LAST, limit_category_desc DESC NULLS LAST,
        arrival_limit DESC NULLS LAST, arrival_unit_desc DESC NULLS LAST,
        departure_limit DESC NULLS LAST, departure_unit_desc DESC NULLS LAST,
        main_measure_desc DESC NULLS LAST, main_measure_value DESC NULLS LAST,
        category_code DESC NULLS LAST, category_name DESC NULLS LAST, is_delist DESC NULLS LAST,
        product_color DESC NULLS LAST, alcohol_degree DESC NULLS LAST,
        is_travelkit DESC NULLS LAST
) = 1
