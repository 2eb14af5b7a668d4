SELECT row_number() OVER (ORDER BY total_carrito, comercio_bandera_nombre)::INT AS position, *
FROM staple_totals WHERE productos_encontrados = 6
