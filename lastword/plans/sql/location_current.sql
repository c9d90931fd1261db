SELECT * EXCLUDE (load_date)
FROM input_location
QUALIFY row_number() OVER (
    PARTITION BY location_code
    ORDER BY load_date DESC NULLS LAST, location_desc DESC NULLS LAST,
        location_category_name DESC NULLS LAST, city DESC NULLS LAST, county DESC NULLS LAST,
        region_name DESC NULLS LAST, country DESC NULLS LAST, capacity DESC NULLS LAST,
        channel DESC NULLS LAST
) = 1
