SELECT column_name, raw_id, NULL::VARCHAR AS repaired_id, count(*) AS n_rows
FROM precios UNPIVOT (raw_id FOR column_name IN (id_comercio, id_bandera, id_sucursal, id_producto, productos_ean))
WHERE raw_id = 'nan'
GROUP BY ALL
