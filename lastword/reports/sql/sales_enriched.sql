SELECT s.product_code, s.location_code, sales_date, sales_quantity, sales_revenue, currency_code,
    sales_revenue - purchase_amount AS margin,
    product_brand, category_code, category_name, region_name, channel
FROM sales_current AS s
LEFT JOIN product_current USING (product_code)
LEFT JOIN location_current USING (location_code)
