SELECT comercio_bandera_nombre, id_comercio, id_bandera, id_sucursal, sucursales_nombre, sucursales_tipo,
       productos_ean, productos_descripcion, productos_precio_lista
FROM chain_prices
LEFT JOIN (
    SELECT * FROM clean_stores
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id_comercio, id_bandera, id_sucursal ORDER BY sucursales_nombre, sucursales_tipo)
) USING (id_comercio, id_bandera, id_sucursal)
