SELECT productos_ean, id_comercio, id_bandera, id_sucursal, productos_precio_lista,
       NULL::DECIMAL(18, 4) AS productos_precio_referencia, NULL::VARCHAR AS productos_descripcion,
       productos_precio_unitario_promo1, NULL::DECIMAL(18, 4) AS productos_precio_unitario_promo2
FROM clean_history
