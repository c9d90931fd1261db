WITH loads AS (
    SELECT DISTINCT ON (location_code, load_date) *
    FROM input_location
    WHERE location_code IS NOT NULL AND load_date IS NOT NULL
    ORDER BY ALL DESC NULLS LAST
), starts AS (
    SELECT *, json_array(location_category_name, region_name, capacity, channel)::VARCHAR AS tracked
    FROM loads
    QUALIFY tracked
        IS DISTINCT FROM lag(tracked) OVER (PARTITION BY location_code ORDER BY load_date)
)
SELECT location_code, (row_number() OVER in_order)::INT AS version_no,
    location_category_name, region_name, capacity, channel,
    load_date AS valid_from, lead(load_date) OVER in_order AS valid_to
FROM starts
WINDOW in_order AS (PARTITION BY location_code ORDER BY load_date)
