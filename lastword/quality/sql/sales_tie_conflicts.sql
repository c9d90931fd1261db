WITH latest AS (
    SELECT DISTINCT * FROM input_sales
    QUALIFY rank() OVER (
        PARTITION BY product_code, location_code, sales_date ORDER BY load_date DESC NULLS LAST
    ) = 1
)
SELECT product_code, location_code, sales_date, load_date, count(*) AS candidates,
    min(sales_quantity) AS min_quantity, max(sales_quantity) AS max_quantity,
    min(sales_revenue) AS min_revenue, max(sales_revenue) AS max_revenue
FROM latest
GROUP BY ALL
HAVING count(*) > 1
