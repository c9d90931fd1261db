SELECT * EXCLUDE (load_date)
FROM input_passenger
QUALIFY row_number() OVER (
    PARTITION BY date_id, region_name, direction
    ORDER BY load_date DESC NULLS LAST, passenger_count DESC NULLS LAST
) = 1
