SELECT * FROM supplier_current
