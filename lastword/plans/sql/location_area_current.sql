SELECT * EXCLUDE (load_date)
FROM input_location_area
QUALIFY row_number() OVER (
    PARTITION BY region_name, direction
    ORDER BY load_date DESC NULLS LAST, store_area_m2 DESC NULLS LAST
) = 1
