SELECT s.product_code, s.location_code, sales_date, price_type, price,
    (price::DECIMAL(26, 2) * sales_quantity - sales_revenue)::DECIMAL(26, 2) AS shortfall
FROM sales_current AS s
LEFT JOIN location_current AS l ON l.location_code = s.location_code
LEFT JOIN price_periods AS p
    ON p.product_code = s.product_code AND p.location_code = s.location_code
    AND p.currency = s.currency_code AND p.channel = l.channel
    AND sales_date BETWEEN first_day AND last_day
QUALIFY row_number() OVER (
    PARTITION BY s.product_code, s.location_code, sales_date
    ORDER BY start_date_id DESC, update_date_id DESC NULLS LAST, end_date_id DESC NULLS LAST
) = 1
