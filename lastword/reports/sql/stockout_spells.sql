WITH ahead AS (
    SELECT *,
        min(if(stock > 0, day, NULL)) OVER (
            PARTITION BY location_code, product_code ORDER BY day DESC
        ) AS restock_date
    FROM stock_counts
)
SELECT location_code, product_code, min(day) AS out_date, count(*) AS count_rows, restock_date,
    (restock_date - min(day))::INT AS days_out
FROM ahead
WHERE stock <= 0
GROUP BY location_code, product_code, restock_date
