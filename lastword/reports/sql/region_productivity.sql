WITH sold AS (
    SELECT region_name, strftime(sales_date, '%Y%m')::INT AS month_id,
        sum(sales_quantity)::BIGINT AS units
    FROM sales_current JOIN location_current USING (location_code)
    WHERE region_name IS NOT NULL AND sales_date IS NOT NULL AND sales_quantity IS NOT NULL
    GROUP BY ALL
), registers AS (
    SELECT region_name, sum(count_of_cash_register)::BIGINT AS tills
    FROM cash_register_count_current JOIN location_current USING (location_code)
    GROUP BY ALL
), floors AS (
    SELECT region_name, sum(store_area_m2)::DECIMAL(19, 2) AS area_m2
    FROM location_area_current
    GROUP BY ALL
)
SELECT region_name, month_id, units, sales_staff_count AS staff, tills, area_m2,
    if(staff > 0, units / staff, NULL) AS units_per_staff,
    if(tills > 0, units / tills, NULL) AS units_per_till,
    if(area_m2 > 0, units / area_m2::DOUBLE, NULL) AS units_per_m2
FROM sold
LEFT JOIN employee_count_current USING (region_name, month_id)
LEFT JOIN registers USING (region_name)
LEFT JOIN floors USING (region_name)
