WITH takings AS (
    SELECT region_name, sales_date, currency_code, sum(sales_revenue)::DECIMAL(24, 2) AS revenue
    FROM sales_current JOIN location_current USING (location_code)
    WHERE region_name IS NOT NULL AND sales_date IS NOT NULL AND sales_revenue IS NOT NULL
    GROUP BY ALL
), travellers AS (
    SELECT region_name, date_id, sum(passenger_count)::BIGINT AS passengers
    FROM passenger_current
    GROUP BY ALL
)
SELECT takings.*, passengers,
    if(passengers > 0, revenue::DOUBLE / passengers, NULL) AS revenue_per_passenger
FROM takings
LEFT JOIN travellers
    ON travellers.region_name = takings.region_name
    AND date_id = strftime(sales_date, '%Y%m%d')::INT
