-- Every valid day id that the feeds use, with the day that it names.
WITH ids (id) AS (
    SELECT date_id FROM input_inventory
    UNION SELECT date_id FROM input_product_market_price
    UNION SELECT unnest([start_date_id, end_date_id, 99991231]) FROM input_price
)
SELECT id, try_strptime(id::VARCHAR, '%Y%m%d')::DATE AS day
FROM ids
WHERE id BETWEEN 19000101 AND 99991231 AND day IS NOT NULL
