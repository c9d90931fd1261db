WITH earlier AS (
    SELECT * FROM input_sales
    WHERE load_date < '2024-07-01'
    QUALIFY row_number() OVER (
        PARTITION BY product_code, location_code, sales_date
        ORDER BY load_date DESC, sales_quantity DESC NULLS LAST,
            sales_quantity_unit DESC NULLS LAST, sales_revenue DESC NULLS LAST,
            purchase_amount DESC NULLS LAST, currency_code DESC NULLS LAST
    ) = 1
), different AS (
    SELECT * FROM sales_current EXCEPT SELECT * EXCLUDE (load_date) FROM earlier
)
SELECT d.*,
    CASE WHEN e.load_date IS NULL THEN 'insert' ELSE 'update' END AS change_type,
    CASE WHEN e.load_date IS NOT NULL THEN concat_ws(
        ',',
        if(d.sales_quantity IS DISTINCT FROM e.sales_quantity, 'sales_quantity', NULL),
        if(d.sales_quantity_unit IS DISTINCT FROM e.sales_quantity_unit,
            'sales_quantity_unit', NULL),
        if(d.sales_revenue IS DISTINCT FROM e.sales_revenue, 'sales_revenue', NULL),
        if(d.purchase_amount IS DISTINCT FROM e.purchase_amount, 'purchase_amount', NULL),
        if(d.currency_code IS DISTINCT FROM e.currency_code, 'currency_code', NULL)
    ) END AS changed_columns
FROM different AS d
LEFT JOIN earlier AS e
    ON d.product_code IS NOT DISTINCT FROM e.product_code
    AND d.location_code IS NOT DISTINCT FROM e.location_code
    AND d.sales_date IS NOT DISTINCT FROM e.sales_date
