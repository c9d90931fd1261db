WITH profiles AS (
    SELECT 'inventory' AS feed, * FROM (UNPIVOT (
        SELECT {
            cells: coalesce(list(COLUMNS(*)::VARCHAR), []), kind: typeof(first(COLUMNS(*)))
        } FROM input_inventory
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'location' AS feed, * FROM (UNPIVOT (
        SELECT {
            cells: coalesce(list(COLUMNS(*)::VARCHAR), []), kind: typeof(first(COLUMNS(*)))
        } FROM input_location
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'passenger' AS feed, * FROM (UNPIVOT (
        SELECT {
            cells: coalesce(list(COLUMNS(*)::VARCHAR), []), kind: typeof(first(COLUMNS(*)))
        } FROM input_passenger
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'price' AS feed, * FROM (UNPIVOT (
        SELECT {
            cells: coalesce(list(COLUMNS(*)::VARCHAR), []), kind: typeof(first(COLUMNS(*)))
        } FROM input_price
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'product' AS feed, * FROM (UNPIVOT (
        SELECT {
            cells: coalesce(list(COLUMNS(*)::VARCHAR), []), kind: typeof(first(COLUMNS(*)))
        } FROM input_product
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'product_market_price' AS feed, * FROM (UNPIVOT (
        SELECT {
            cells: coalesce(list(COLUMNS(*)::VARCHAR), []), kind: typeof(first(COLUMNS(*)))
        } FROM input_product_market_price
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'promotion' AS feed, * FROM (UNPIVOT (
        SELECT {
            cells: coalesce(list(COLUMNS(*)::VARCHAR), []), kind: typeof(first(COLUMNS(*)))
        } FROM input_promotion
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'sales' AS feed, * FROM (UNPIVOT (
        SELECT {
            cells: coalesce(list(COLUMNS(*)::VARCHAR), []), kind: typeof(first(COLUMNS(*)))
        } FROM input_sales
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'supplier' AS feed, * FROM (UNPIVOT (
        SELECT {
            cells: coalesce(list(COLUMNS(*)::VARCHAR), []), kind: typeof(first(COLUMNS(*)))
        } FROM input_supplier
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'employee_count' AS feed, * FROM (UNPIVOT (
        SELECT {
            cells: coalesce(list(COLUMNS(*)::VARCHAR), []), kind: typeof(first(COLUMNS(*)))
        } FROM input_employee_count
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'cash_register_count' AS feed, * FROM (UNPIVOT (
        SELECT {
            cells: coalesce(list(COLUMNS(*)::VARCHAR), []), kind: typeof(first(COLUMNS(*)))
        } FROM input_cash_register_count
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'location_area' AS feed, * FROM (UNPIVOT (
        SELECT {
            cells: coalesce(list(COLUMNS(*)::VARCHAR), []), kind: typeof(first(COLUMNS(*)))
        } FROM input_location_area
    ) ON COLUMNS(*))
)
SELECT feed, name AS column_name,
    len(value.cells) AS row_count,
    len(value.cells) - list_count(value.cells) AS null_count,
    list_unique(value.cells)::BIGINT AS distinct_count,
    CASE WHEN value.kind = 'VARCHAR' THEN
        len([cell FOR cell IN value.cells IF cell = '' OR cell LIKE ' %' OR cell LIKE '% '])
    END AS untidy_count
FROM profiles
