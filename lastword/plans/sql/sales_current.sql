SELECT * EXCLUDE (load_date)
FROM input_sales
QUALIFY row_number() OVER (
    PARTITION BY product_code, location_code, sales_date
    ORDER BY load_date DESC NULLS LAST, sales_quantity DESC NULLS LAST,
        sales_quantity_unit DESC NULLS LAST, sales_revenue DESC NULLS LAST,
        purchase_amount DESC NULLS LAST, currency_code DESC NULLS LAST
) = 1
