WITH shelves AS (
    SELECT location_code, product_code, greatest(arg_max(stock, day), 0) AS on_hand
    FROM stock_counts
    WHERE day <= '2024-09-30'
    GROUP BY ALL
)
SELECT shelves.*,
    coalesce(sum(sales_quantity) FILTER (
        sales_date BETWEEN '2024-09-03' AND '2024-09-30'
    ), 0)::BIGINT AS units_28d
FROM shelves LEFT JOIN sales_current USING (location_code, product_code)
GROUP BY ALL
