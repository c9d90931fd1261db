WITH levels AS (
    SELECT *, unnest([0, 1, 2, 3, 4]) AS depth
    FROM sales_current LEFT JOIN product_current USING (product_code)
)
SELECT currency_code, depth,
    if(depth >= 1, hierarchy_1_code, NULL) AS hierarchy_1_code,
    if(depth >= 2, hierarchy_2_code, NULL) AS hierarchy_2_code,
    if(depth >= 3, hierarchy_3_code, NULL) AS hierarchy_3_code,
    if(depth >= 4, hierarchy_4_code, NULL) AS hierarchy_4_code,
    count(*) AS row_count,
    sum(sales_revenue)::DECIMAL(24, 2) AS revenue,
    sum(sales_revenue - purchase_amount)::DECIMAL(24, 2) AS margin
FROM levels
GROUP BY ALL
