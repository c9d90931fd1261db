WITH marked AS (
    SELECT *, coalesce(strftime(load_date, '%Y-%m') = '2024-06', true) AS late FROM input_sales
)
SELECT * EXCLUDE (late),
    CASE
        WHEN bool_and(late) OVER by_key THEN 'inserted'
        WHEN late THEN 'updated'
        ELSE 'kept'
    END AS merge_action
FROM marked
WINDOW by_key AS (PARTITION BY product_code, location_code, sales_date)
QUALIFY row_number() OVER (
    by_key
    ORDER BY load_date DESC NULLS LAST, sales_quantity DESC NULLS LAST,
        sales_quantity_unit DESC NULLS LAST, sales_revenue DESC NULLS LAST,
        purchase_amount DESC NULLS LAST, currency_code DESC NULLS LAST, late
) = 1
