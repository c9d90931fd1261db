WITH usable AS (
    SELECT * FROM input_sales
    WHERE COLUMNS(['product_code', 'location_code', 'sales_date', 'load_date']) IS NOT NULL
), loads AS (
    SELECT DISTINCT ON (product_code, location_code, sales_date, load_date) *
    FROM usable
    ORDER BY ALL DESC NULLS LAST
), versions AS (
    SELECT product_code, location_code, sales_date,
        list(sales_quantity ORDER BY load_date) AS units,
        list(sales_revenue ORDER BY load_date) AS revenues
    FROM loads
    GROUP BY ALL
)
SELECT location_code, strftime(sales_date, '%Y%m')::INT AS month_id, count(*) AS key_count,
    count(*) FILTER (len(units) > 1) AS redelivered_keys,
    count(*) FILTER (
        units[1] IS DISTINCT FROM units[-1] OR revenues[1] IS DISTINCT FROM revenues[-1]
    ) AS restated_keys,
    sum(coalesce(units[-1], 0)::BIGINT - coalesce(units[1], 0))::BIGINT AS units_change
FROM versions
GROUP BY ALL
