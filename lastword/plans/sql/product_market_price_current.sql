SELECT * EXCLUDE (load_date)
FROM input_product_market_price
QUALIFY row_number() OVER (
    PARTITION BY date_id, product_code, price_location_id
    ORDER BY load_date DESC NULLS LAST, market_price_amount DESC NULLS LAST
) = 1
