SELECT column_name, raw_id, left(raw_id, -2) AS repaired_id, count(*) AS n_rows
FROM precios UNPIVOT (raw_id FOR column_name IN (id_comercio, id_bandera, id_sucursal, id_producto, productos_ean))
WHERE ends_with(raw_id, '.0')
GROUP BY ALL
