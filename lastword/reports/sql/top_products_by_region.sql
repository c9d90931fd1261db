WITH sellers AS (
    SELECT region_name, strftime(sales_date, '%Y%m')::INT AS month_id, product_code,
        sum(sales_quantity)::BIGINT AS units
    FROM sales_current JOIN location_current USING (location_code)
    WHERE region_name IS NOT NULL AND product_code IS NOT NULL AND sales_date IS NOT NULL
    GROUP BY ALL
    HAVING units > 0
)
SELECT region_name, month_id, (row_number() OVER chart)::INT AS sales_rank, product_code, units
FROM sellers
WINDOW chart AS (PARTITION BY region_name, month_id ORDER BY units DESC, product_code)
QUALIFY sales_rank <= 5
