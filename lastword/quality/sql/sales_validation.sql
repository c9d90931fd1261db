SELECT location_code,
    CASE
        WHEN product_code IS NULL OR location_code IS NULL OR sales_date IS NULL THEN 'missing_key'
        WHEN load_date IS NULL THEN 'missing_load_date'
        WHEN sales_date > load_date::DATE THEN 'future_date'
        WHEN sales_quantity IS NULL OR sales_revenue IS NULL THEN 'missing_amount'
        ELSE 'accepted'
    END AS outcome,
    count(*) AS row_count,
    count(DISTINCT (product_code, location_code, sales_date)) AS key_count
FROM input_sales
GROUP BY ALL
