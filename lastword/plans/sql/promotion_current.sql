SELECT * EXCLUDE (load_date)
FROM input_promotion
QUALIFY row_number() OVER (
    PARTITION BY receipt_date, product_code, promotion_id, promotion_type_id, promotion_code
    ORDER BY load_date DESC NULLS LAST, promotion_name DESC NULLS LAST,
        promotion_description DESC NULLS LAST, quantity DESC NULLS LAST,
        discount_amount_sales DESC NULLS LAST, currency_code DESC NULLS LAST,
        integration_type_id DESC NULLS LAST
) = 1
