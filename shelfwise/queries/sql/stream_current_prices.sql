SELECT id_comercio, id_bandera, id_sucursal, productos_ean, feed_date, row_id, productos_precio_lista,
       productos_precio_unitario_promo1
FROM current_rows
