WITH fastest AS (
    SELECT product_id AS product_code, supplier_code, leadtime
    FROM supplier_current
    WHERE supplier_code IS NOT NULL AND leadtime > 0
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY leadtime, supplier_code) = 1
)
SELECT location_code, product_code, on_hand, units_28d, supplier_code, leadtime,
    ((units_28d::HUGEINT * (coalesce(leadtime, 14)::BIGINT + 7) + 27) // 28 - on_hand)::BIGINT
        AS order_units
FROM shelf_status
LEFT JOIN fastest USING (product_code)
LEFT JOIN product_current USING (product_code)
WHERE order_units > 0 AND is_delist IS NOT TRUE
