WITH texts (feed, column_name, spelling) AS (
    SELECT 'passenger', 'region_name', region_name FROM input_passenger
    UNION ALL SELECT 'passenger', 'direction', direction FROM input_passenger
    UNION ALL SELECT 'price', 'channel', channel FROM input_price
    UNION ALL SELECT 'promotion', 'promotion_type_id', promotion_type_id FROM input_promotion
    UNION ALL SELECT 'promotion', 'promotion_code', promotion_code FROM input_promotion
    UNION ALL SELECT 'employee_count', 'region_name', region_name FROM input_employee_count
    UNION ALL SELECT 'location_area', 'region_name', region_name FROM input_location_area
    UNION ALL SELECT 'location_area', 'direction', direction FROM input_location_area
), spellings AS (
    SELECT *, count(*) AS row_count FROM texts GROUP BY ALL
)
SELECT *,
    first_value(spelling) OVER (
        PARTITION BY feed, column_name,
            replace(replace(lower(nfc_normalize(trim(spelling, ' '))), 'ı', 'i'), 'ß', 'ss')
        ORDER BY row_count DESC, spelling
    ) AS usual_spelling
FROM spellings
QUALIFY spelling <> usual_spelling
