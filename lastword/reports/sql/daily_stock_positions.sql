WITH carried AS (
    SELECT *, day + unnest(range(14))::INT AS stock_date FROM stock_counts
), positions AS (
    SELECT * FROM carried
    WHERE stock_date <= (SELECT max(day) FROM stock_counts)
    QUALIFY day = max(day) OVER (PARTITION BY location_code, product_code, stock_date)
)
SELECT location_code, stock_date, count(*) AS products,
    count(*) FILTER (day = stock_date) AS counted,
    count(*) FILTER (stock <= 0) AS out_of_stock,
    sum(stock)::BIGINT AS units
FROM positions
GROUP BY ALL
