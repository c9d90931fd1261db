SELECT product_code, channel, location_code, price_type, start_date_id, end_date_id,
    update_date_id, price, currency
FROM input_price
QUALIFY row_number() OVER (
    PARTITION BY product_code, channel, location_code, price_type, start_date_id, end_date_id,
        update_date_id
    ORDER BY load_date DESC NULLS LAST, price DESC NULLS LAST, currency DESC NULLS LAST
) = 1
