SELECT location_code, count(*) AS products, sum(on_hand)::BIGINT AS units_on_hand,
    sum(if(units_28d <= 0, on_hand, 0))::BIGINT AS idle_units,
    sum(if(units_28d > 0, greatest(on_hand - (units_28d * 90 + 27) // 28, 0), 0))::BIGINT
        AS excess_units,
    sum(on_hand) * 28 / sum(units_28d) FILTER (units_28d > 0) AS days_of_cover
FROM shelf_status
GROUP BY ALL
