SELECT unnest([
    'inventory', 'location', 'passenger', 'price', 'product', 'product_market_price',
    'promotion', 'sales', 'supplier', 'employee_count', 'cash_register_count', 'location_area'
]) AS feed
