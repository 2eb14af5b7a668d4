SELECT row_number() OVER (ORDER BY precio_minimo, comercio_bandera_nombre, productos_descripcion)::INT AS position,
       comercio_bandera_nombre, productos_descripcion, precio_minimo
FROM spelling_prices
WHERE productos_ean = '2000000000015'
