WITH steps AS (
    SELECT location_code, product_code, day AS count_date, lag(day) OVER shelf AS previous_date,
        stock::BIGINT - lag(stock) OVER shelf AS stock_change
    FROM stock_counts
    WINDOW shelf AS (PARTITION BY location_code, product_code ORDER BY day)
), summed AS (
    SELECT steps.*, coalesce(sum(sales_quantity), 0)::BIGINT AS units_sold
    FROM steps
    LEFT JOIN sales_current AS s
        ON s.location_code = steps.location_code AND s.product_code = steps.product_code
        AND sales_date > previous_date AND sales_date <= count_date
    GROUP BY ALL
)
SELECT *, stock_change + units_sold AS implied_receipts FROM summed WHERE implied_receipts <> 0
