WITH RECURSIVE offers AS (
    SELECT DISTINCT product_id, supplier_code FROM input_supplier
    WHERE product_id IS NOT NULL AND supplier_code IS NOT NULL
), reach (supplier_code, reached) AS (
    SELECT supplier_code, supplier_code FROM offers
    UNION
    SELECT reach.supplier_code, b.supplier_code
    FROM reach
    JOIN offers AS a ON a.supplier_code = reached
    JOIN offers AS b ON b.product_id = a.product_id
), members AS (
    SELECT supplier_code, min(reached) AS group_code FROM reach GROUP BY ALL
), sizes AS (
    SELECT group_code, count(DISTINCT supplier_code) AS group_suppliers,
        count(DISTINCT product_id) AS group_products
    FROM members JOIN offers USING (supplier_code)
    GROUP BY ALL
)
SELECT * FROM members JOIN sizes USING (group_code)
