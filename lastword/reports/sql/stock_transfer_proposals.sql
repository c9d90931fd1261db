WITH shelves AS (
    SELECT product_code, country, location_code,
        on_hand - greatest(units_28d, 0) AS spare,
        (greatest(units_28d, 0) + 1) // 2 - on_hand AS need
    FROM shelf_status JOIN location_current USING (location_code)
), givers AS (
    SELECT *, sum(spare) OVER (
        PARTITION BY product_code, country ORDER BY spare DESC, location_code
    ) AS given
    FROM shelves WHERE spare > 0
), takers AS (
    SELECT *, sum(need) OVER (
        PARTITION BY product_code, country ORDER BY need DESC, location_code
    ) AS taken
    FROM shelves WHERE need > 0
)
SELECT product_code, givers.location_code AS from_location_code,
    takers.location_code AS to_location_code, country,
    (least(given, taken) - greatest(given - givers.spare, taken - takers.need))::BIGINT AS units
FROM givers JOIN takers USING (product_code, country)
WHERE units > 0
