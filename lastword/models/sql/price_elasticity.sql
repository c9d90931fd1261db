WITH weeks AS (
    SELECT product_code, currency_code, ln(sum(sales_quantity)) AS y,
        ln(sum(sales_revenue)::DOUBLE / sum(sales_quantity)) AS x
    FROM sales_current
    WHERE COLUMNS(['product_code', 'currency_code', 'sales_date']) IS NOT NULL
        AND sales_quantity > 0 AND sales_revenue > 0
    GROUP BY product_code, currency_code, date_trunc('week', sales_date)
)
SELECT product_code, currency_code, count(*) AS week_count,
    regr_slope(y, x) AS elasticity, regr_intercept(y, x) AS intercept
FROM weeks
GROUP BY ALL
HAVING count(*) >= 8 AND var_pop(x) > 0.0001 AND var_pop(y) > 0.0001
