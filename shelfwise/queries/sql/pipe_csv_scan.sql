SELECT file_id, row_no,
       sent['id_comercio'] AS id_comercio,
       sent['id_bandera'] AS id_bandera,
       sent['id_sucursal'] AS id_sucursal,
       sent['productos_ean'] AS productos_ean,
       sent['id_producto'] AS id_producto,
       sent['productos_descripcion'] AS productos_descripcion,
       sent['productos_marca'] AS productos_marca,
       sent['productos_precio_lista'] AS productos_precio_lista,
       sent['productos_precio_referencia'] AS productos_precio_referencia,
       sent['productos_precio_unitario_promo1'] AS productos_precio_unitario_promo1,
       sent['productos_precio_unitario_promo2'] AS productos_precio_unitario_promo2
FROM upload_records
WHERE contains(base_name, 'productos')
