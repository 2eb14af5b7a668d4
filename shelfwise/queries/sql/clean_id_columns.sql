SELECT 'precios' AS source_table, id_comercio, id_bandera, id_sucursal, id_producto, productos_ean FROM clean_prices
UNION ALL SELECT 'sucursales', id_comercio, id_bandera, id_sucursal, NULL, NULL FROM clean_stores
UNION ALL SELECT 'comercios', id_comercio, id_bandera, NULL, NULL, NULL FROM clean_retailers
