WITH deliveries AS (
    SELECT id_comercio, feed_date, lag(feed_date) OVER (PARTITION BY id_comercio ORDER BY feed_date) AS previous_date
    FROM (SELECT DISTINCT id_comercio, feed_date FROM counted_days)
), links AS (
    SELECT id_comercio, feed_date, count(before) AS n_matched,
           coalesce(geomean(productos_precio_lista::DOUBLE / before::DOUBLE), 1) AS link
    FROM counted_days JOIN deliveries USING (id_comercio, feed_date)
    LEFT JOIN (SELECT id_comercio, id_bandera, id_sucursal, productos_ean, feed_date AS previous_date,
                      productos_precio_lista AS before FROM counted_days)
        USING (id_comercio, id_bandera, id_sucursal, productos_ean, previous_date)
    GROUP BY id_comercio, feed_date
)
SELECT *, 100 * product(link) OVER (PARTITION BY id_comercio ORDER BY feed_date) AS price_index FROM links
