WITH starts AS (
    SELECT *, json_array(product_desc, status, category_code, is_delist)::VARCHAR AS tracked
    FROM product_loads
    QUALIFY tracked
        IS DISTINCT FROM lag(tracked) OVER (PARTITION BY product_code ORDER BY load_date)
)
SELECT product_code, (row_number() OVER in_order)::INT AS version_no,
    product_desc, status, category_code, is_delist,
    load_date AS valid_from, lead(load_date) OVER in_order AS valid_to
FROM starts
WINDOW in_order AS (PARTITION BY product_code ORDER BY load_date)
