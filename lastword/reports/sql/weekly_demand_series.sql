WITH weekly AS (
    SELECT product_code, location_code, date_trunc('week', sales_date)::DATE AS week_start,
        sum(sales_quantity)::BIGINT AS sold
    FROM sales_current
    WHERE COLUMNS(['product_code', 'location_code', 'sales_date', 'sales_quantity']) IS NOT NULL
    GROUP BY ALL
), spans AS (
    SELECT product_code, location_code, min(week_start) AS first_week, max(week_start) AS last_week
    FROM weekly
    GROUP BY ALL
), weeks AS (
    SELECT product_code, location_code,
        unnest(generate_series(first_week, last_week, INTERVAL 7 DAY))::DATE AS week_start
    FROM spans
)
SELECT weeks.*, coalesce(sold, 0) AS units, lag(units) OVER series AS previous_units,
    avg(units) OVER (series ROWS 3 PRECEDING) AS mean_4_weeks
FROM weeks LEFT JOIN weekly USING (product_code, location_code, week_start)
WINDOW series AS (PARTITION BY product_code, location_code ORDER BY week_start)
