-- The columns that each kind of file must have.
SELECT * FROM (VALUES
    ('orders', 1, 'order_id', 'int'),
    ('orders', 2, 'order_date', 'date'),
    ('orders', 3, 'user_id', 'int'),
    ('orders', 4, 'product_id', 'int'),
    ('orders', 5, 'qty', 'int'),
    ('orders', 6, 'unit_price', 'float'),
    ('orders', 7, 'order_status', 'str'),
    ('products', 1, 'product_id', 'int'),
    ('products', 2, 'product_name', 'str'),
    ('products', 3, 'category', 'str'),
    ('products', 4, 'price', 'float'),
    ('inventory', 1, 'product_id', 'int'),
    ('inventory', 2, 'warehouse_id', 'str'),
    ('inventory', 3, 'stock_on_hand', 'int'),
    ('inventory', 4, 'last_restock_date', 'date')
) AS feed(kind, place, column_name, column_type)
