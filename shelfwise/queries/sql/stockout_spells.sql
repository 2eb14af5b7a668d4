SELECT id_comercio, id_bandera, id_sucursal, productos_ean, min(reported) AS out_from, count(*) AS n_days,
       productos_precio_lista AS price_before, back_on, price_after
FROM (
    SELECT *, lead(feed_date) OVER listing AS back_on, lead(productos_precio_lista) OVER listing AS price_after
    FROM counted_days WINDOW listing AS (PARTITION BY id_comercio, id_bandera, id_sucursal, productos_ean ORDER BY feed_date)
)
JOIN (SELECT DISTINCT id_comercio, id_bandera, id_sucursal, feed_date AS reported FROM counted_days)
    USING (id_comercio, id_bandera, id_sucursal)
WHERE reported > feed_date AND (back_on IS NULL OR reported < back_on)
GROUP BY id_comercio, id_bandera, id_sucursal, productos_ean, productos_precio_lista, back_on, price_after
