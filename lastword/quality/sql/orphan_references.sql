WITH uses (feed, master, code) AS (
    SELECT 'sales', 'product', product_code FROM sales_current
    UNION ALL SELECT 'inventory', 'product', product_code FROM inventory_current
    UNION ALL SELECT 'price', 'product', product_code FROM price_current
    UNION ALL
    SELECT 'product_market_price', 'product', product_code FROM product_market_price_current
    UNION ALL SELECT 'promotion', 'product', product_code FROM promotion_current
    UNION ALL SELECT 'supplier', 'product', product_id FROM supplier_current
    UNION ALL SELECT 'sales', 'location', location_code FROM sales_current
    UNION ALL SELECT 'inventory', 'location', location_code FROM inventory_current
    UNION ALL SELECT 'price', 'location', location_code FROM price_current
    UNION ALL
    SELECT 'cash_register_count', 'location', location_code FROM cash_register_count_current
), known (master, code) AS (
    SELECT 'product', product_code FROM input_product
    UNION ALL SELECT 'location', location_code FROM input_location
)
SELECT feed, master, code, count(*) AS row_count
FROM uses ANTI JOIN known USING (master, code)
WHERE code IS NOT NULL
GROUP BY ALL
