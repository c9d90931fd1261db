SELECT * EXCLUDE (load_date)
FROM input_cash_register_count
QUALIFY row_number() OVER (
    PARTITION BY location_code
    ORDER BY load_date DESC NULLS LAST, count_of_cash_register DESC NULLS LAST
) = 1
