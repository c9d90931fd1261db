-- The row that counts for each product in each load.
SELECT DISTINCT ON (product_code, load_date) *
FROM input_product
WHERE product_code IS NOT NULL AND load_date IS NOT NULL
ORDER BY ALL DESC NULLS LAST
