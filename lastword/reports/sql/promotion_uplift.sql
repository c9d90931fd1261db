WITH periods AS (
    SELECT promotion_id, product_code, min(receipt_date) AS first_day, max(receipt_date) AS last_day
    FROM promotion_current
    WHERE promotion_id IS NOT NULL AND product_code IS NOT NULL AND receipt_date IS NOT NULL
    GROUP BY ALL
), summed AS (
    SELECT periods.*,
        coalesce(sum(sales_quantity) FILTER (
            sales_date BETWEEN first_day AND last_day
        ), 0)::BIGINT AS promo_units,
        coalesce(sum(sales_quantity) FILTER (
            sales_date BETWEEN first_day - 28 AND first_day - 1
        ), 0)::BIGINT AS base_units
    FROM periods LEFT JOIN sales_current USING (product_code)
    GROUP BY ALL
)
SELECT *,
    if(base_units > 0, promo_units / (last_day - first_day + 1) / (base_units / 28), NULL) AS uplift
FROM summed
