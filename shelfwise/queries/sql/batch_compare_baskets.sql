SELECT basket_id,
       row_number() OVER (PARTITION BY basket_id ORDER BY total_carrito, comercio_bandera_nombre)::INT AS position,
       comercio_bandera_nombre, total_carrito, productos_encontrados
FROM basket_totals
