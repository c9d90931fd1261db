WITH known AS (
    SELECT s.*, p.category_code
    FROM sales_current AS s
    LEFT JOIN product_loads AS p
        ON p.product_code = s.product_code AND p.load_date::DATE <= s.sales_date
    WHERE sales_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY s.product_code, location_code, sales_date ORDER BY p.load_date DESC
    ) = 1
)
SELECT strftime(sales_date, '%Y%m')::INT AS month_id, category_code, currency_code,
    count(*) AS row_count, sum(sales_quantity)::BIGINT AS units,
    sum(sales_revenue)::DECIMAL(24, 2) AS revenue
FROM known
GROUP BY ALL
