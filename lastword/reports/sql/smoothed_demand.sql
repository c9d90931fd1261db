WITH spaced AS (
    SELECT *, sales_date - lag(sales_date) OVER series AS gap
    FROM sales_current
    WHERE COLUMNS(['product_code', 'location_code', 'sales_date']) IS NOT NULL
        AND sales_quantity > 0
    WINDOW series AS (PARTITION BY product_code, location_code ORDER BY sales_date)
), sequences AS (
    SELECT product_code, location_code, count(*) AS selling_days,
        list(sales_quantity::DOUBLE ORDER BY sales_date) AS sizes,
        list(gap::DOUBLE ORDER BY sales_date) FILTER (gap IS NOT NULL) AS gaps
    FROM spaced
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT product_code, location_code, selling_days,
    list_reduce(sizes, lambda so_far, x: 0.9 * so_far + 0.1 * x) AS smoothed_units,
    list_reduce(gaps, lambda so_far, x: 0.9 * so_far + 0.1 * x) AS smoothed_interval,
    smoothed_units / smoothed_interval AS daily_rate
FROM sequences
