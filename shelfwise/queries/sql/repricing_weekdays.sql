SELECT id_comercio,
       ['lunes', 'martes', 'miercoles', 'jueves', 'viernes', 'sabado', 'domingo'][isodow(today.feed_date)] AS weekday,
       count(*) AS n_compared,
       count(*) FILTER (today.productos_precio_lista > yesterday.productos_precio_lista) AS n_raised,
       count(*) FILTER (today.productos_precio_lista < yesterday.productos_precio_lista) AS n_lowered,
       (n_raised + n_lowered) / n_compared AS change_share
FROM counted_days AS today JOIN counted_days AS yesterday USING (id_comercio, id_bandera, id_sucursal, productos_ean)
WHERE yesterday.feed_date = today.feed_date - 1
GROUP BY id_comercio, weekday
