SELECT id_comercio, id_bandera, id_sucursal, productos_ean, productos_precio_lista, median_price, direction
FROM prices_against_median WHERE direction IS NOT NULL
