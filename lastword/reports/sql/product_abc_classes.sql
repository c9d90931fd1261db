WITH earners AS (
    SELECT currency_code, product_code, sum(sales_revenue)::DECIMAL(24, 2) AS revenue
    FROM sales_current
    WHERE currency_code IS NOT NULL AND product_code IS NOT NULL
    GROUP BY ALL
    HAVING revenue > 0
), ranked AS (
    SELECT *, sum(revenue) OVER (PARTITION BY currency_code) AS total,
        sum(revenue) OVER (PARTITION BY currency_code ORDER BY revenue DESC, product_code) AS so_far
    FROM earners
)
SELECT currency_code, product_code, revenue, so_far::DOUBLE / total::DOUBLE AS cumulative_share,
    CASE
        WHEN so_far - revenue < total * 0.8 THEN 'A'
        WHEN so_far - revenue < total * 0.95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
