SELECT id_comercio, id_bandera, id_sucursal, productos_ean, count(*) AS n_rows,
       count(DISTINCT productos_precio_lista) AS n_prices,
       min(productos_precio_lista) AS precio_minimo, max(productos_precio_lista) AS precio_maximo
FROM usable_prices
WHERE id_comercio || id_bandera || id_sucursal IS NOT NULL
GROUP BY ALL HAVING n_prices > 1
