WITH edges AS (
    SELECT DISTINCT product_code, channel, location_code, unnest([first_day, last_day + 1]) AS day
    FROM price_periods
), pieces AS (
    SELECT *,
        lead(day) OVER (PARTITION BY product_code, channel, location_code ORDER BY day) - 1 AS till
    FROM edges
), priced AS (
    SELECT pieces.*, price, currency
    FROM pieces JOIN price_periods USING (product_code, channel, location_code)
    WHERE day BETWEEN first_day AND last_day
    QUALIFY row_number() OVER (
        PARTITION BY product_code, channel, location_code, day
        ORDER BY start_date_id DESC, update_date_id DESC NULLS LAST, end_date_id DESC NULLS LAST
    ) = 1
), runs AS (
    SELECT *,
        till - (sum(till - day + 1) OVER (
            PARTITION BY product_code, channel, location_code, price, currency ORDER BY day
        ))::INT AS run
    FROM priced
)
SELECT product_code, channel, location_code, strftime(min(day), '%Y%m%d')::INT AS from_date_id,
    strftime(max(till), '%Y%m%d')::INT AS to_date_id, price, currency
FROM runs
GROUP BY product_code, channel, location_code, price, currency, run
