WITH snapshots AS (
    SELECT *
    FROM input_sales
    JOIN unnest(['2024-01-01', '2024-04-01', '2024-07-01', '2024-10-01']::DATE[]) AS days (as_of)
        ON load_date < as_of
    QUALIFY row_number() OVER (
        PARTITION BY as_of, product_code, location_code, sales_date
        ORDER BY load_date DESC, sales_quantity DESC NULLS LAST,
            sales_quantity_unit DESC NULLS LAST, sales_revenue DESC NULLS LAST,
            purchase_amount DESC NULLS LAST, currency_code DESC NULLS LAST
    ) = 1
)
SELECT as_of, location_code, currency_code, count(*) AS row_count,
    sum(sales_quantity)::BIGINT AS units, sum(sales_revenue)::DECIMAL(24, 2) AS revenue
FROM snapshots
GROUP BY ALL
