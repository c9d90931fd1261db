SELECT * EXCLUDE (load_date)
FROM input_employee_count
QUALIFY row_number() OVER (
    PARTITION BY region_name, month_id
    ORDER BY load_date DESC NULLS LAST, sales_staff_count DESC NULLS LAST
) = 1
