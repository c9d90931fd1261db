WITH ranked AS (
    SELECT *,
        (product_code, channel, location_code, start_date_id, end_date_id, update_date_id) AS id,
        coalesce(load_date::DATE BETWEEN '2024-06-01' AND '2024-06-07', false) AS withdrawn,
        row_number() OVER (
            PARTITION BY id
            ORDER BY load_date DESC NULLS LAST, price_type DESC NULLS LAST, price DESC NULLS LAST,
                currency DESC NULLS LAST, price_unit DESC NULLS LAST
        ) AS place
    FROM input_price
), remaining AS (
    SELECT * FROM ranked WHERE NOT withdrawn QUALIFY place = min(place) OVER (PARTITION BY id)
)
SELECT was.product_code, was.channel, was.location_code, was.start_date_id, was.end_date_id,
    was.update_date_id,
    CASE WHEN remaining.place IS NULL THEN 'removed' ELSE 'restored' END AS outcome,
    was.price AS withdrawn_price, remaining.price_type, remaining.price, remaining.load_date
FROM ranked AS was LEFT JOIN remaining ON was.id IS NOT DISTINCT FROM remaining.id
WHERE was.place = 1 AND was.withdrawn
