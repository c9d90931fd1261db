SELECT date_id, count(*) AS row_count, sum(stock_quantity)::BIGINT AS stock_total,
    EXISTS (
        SELECT 1 FROM input_inventory AS arriving
        WHERE load_date >= '2024-10-01' AND arriving.date_id IS NOT DISTINCT FROM stored.date_id
    ) AS rewritten
FROM inventory_current AS stored
GROUP BY date_id
