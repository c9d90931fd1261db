WITH own AS (
    SELECT product_code, strftime(sales_date, '%Y%m')::INT AS month_id,
        sum(sales_revenue)::DOUBLE / sum(sales_quantity) AS own_price
    FROM sales_current
    WHERE currency_code = 'TL' AND sales_quantity > 0 AND sales_revenue > 0
    GROUP BY ALL
), market AS (
    SELECT product_code, date_id // 100 AS month_id, count(*) AS observations,
        min(market_price_amount) AS lowest_price,
        median(market_price_amount::DOUBLE) AS median_price
    FROM product_market_price_current JOIN valid_days ON id = date_id
    WHERE market_price_amount > 0
    GROUP BY ALL
)
SELECT *, own_price / median_price AS price_index
FROM own JOIN market USING (product_code, month_id)
