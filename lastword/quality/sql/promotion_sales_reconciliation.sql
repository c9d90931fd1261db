WITH promoted AS (
    SELECT product_code, receipt_date, coalesce(sum(quantity), 0)::BIGINT AS promoted_units
    FROM promotion_current
    WHERE product_code IS NOT NULL AND receipt_date IS NOT NULL
    GROUP BY ALL
)
SELECT p.product_code, p.receipt_date, p.promoted_units,
    coalesce(sum(s.sales_quantity), 0)::BIGINT AS sold_units, count(s.sales_date) AS sales_rows
FROM promoted AS p
LEFT JOIN sales_current AS s ON s.product_code = p.product_code AND s.sales_date = p.receipt_date
GROUP BY p.product_code, p.receipt_date, p.promoted_units
HAVING p.promoted_units > sold_units
