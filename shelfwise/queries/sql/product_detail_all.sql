SELECT productos_ean,
       row_number() OVER (
           PARTITION BY productos_ean ORDER BY precio_minimo, comercio_bandera_nombre, productos_descripcion
       )::INT AS position,
       comercio_bandera_nombre, productos_descripcion, precio_minimo
FROM spelling_prices
