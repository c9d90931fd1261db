WITH covered AS (
    SELECT DISTINCT location_code, sales_date FROM input_sales
    WHERE location_code IS NOT NULL AND sales_date IS NOT NULL
)
SELECT a.location_code, a.sales_date + 1 AS gap_start, min(b.sales_date) - 1 AS gap_end,
    (min(b.sales_date) - a.sales_date - 1)::INT AS missing_days
FROM covered AS a
JOIN covered AS b ON a.location_code = b.location_code AND a.sales_date < b.sales_date
GROUP BY a.location_code, a.sales_date
HAVING missing_days > 0
