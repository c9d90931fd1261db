WITH priced AS (
    SELECT product_code, location_code, sales_date, currency_code,
        (((sales_revenue * 100)::BIGINT // sales_quantity) * 0.01)::DECIMAL(14, 2) AS unit_price
    FROM sales_current
    WHERE product_code IS NOT NULL AND currency_code IS NOT NULL
        AND sales_quantity > 0 AND sales_revenue > 0
), medians AS (
    SELECT product_code, currency_code,
        list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price
    FROM priced
    GROUP BY ALL
)
SELECT * FROM priced JOIN medians USING (product_code, currency_code)
WHERE unit_price > median_price * 10 OR unit_price * 10 < median_price
