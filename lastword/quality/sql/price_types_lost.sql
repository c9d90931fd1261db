WITH marked AS (
    SELECT *, first_value(price_type) OVER best AS kept_type,
        first_value(price) OVER best AS kept_price
    FROM input_price
    WINDOW best AS (
        PARTITION BY product_code, channel, location_code, start_date_id, end_date_id,
            update_date_id
        ORDER BY load_date DESC NULLS LAST, price_type DESC NULLS LAST, price DESC NULLS LAST
    )
)
SELECT product_code, channel, location_code, start_date_id, end_date_id, update_date_id,
    price_type AS lost_type,
    first(price ORDER BY load_date DESC NULLS LAST, price DESC NULLS LAST) AS lost_price,
    kept_type, kept_price
FROM marked
WHERE price_type IS NOT NULL AND price_type IS DISTINCT FROM kept_type
GROUP BY ALL
