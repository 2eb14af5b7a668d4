SELECT productos_ean, productos_descripcion, count(precio_minimo) OVER (PARTITION BY productos_ean) AS n_chains,
       precio_minimo, comercio_bandera_nombre
FROM (
    SELECT productos_ean, min(productos_descripcion) AS productos_descripcion
    FROM spellings WHERE contains(lower(productos_descripcion), 'leche entera') GROUP BY ALL
)
LEFT JOIN best_prices USING (productos_ean)
QUALIFY row_number() OVER (PARTITION BY productos_ean ORDER BY precio_minimo, comercio_bandera_nombre) = 1
