WITH moves AS (
    SELECT id_comercio, productos_ean, today.feed_date,
           CASE WHEN avg((today.productos_precio_lista > yesterday.productos_precio_lista)::INT) > 0.5 THEN 'up'
                WHEN avg((today.productos_precio_lista < yesterday.productos_precio_lista)::INT) > 0.5 THEN 'down'
           END AS direction
    FROM counted_days AS today JOIN counted_days AS yesterday USING (id_comercio, id_bandera, id_sucursal, productos_ean)
    WHERE yesterday.feed_date = today.feed_date - 1
    GROUP BY id_comercio, productos_ean, today.feed_date HAVING direction IS NOT NULL
)
SELECT leader, follower, direction, count(*) AS n_moves, count(lag) AS n_followed, avg(lag) AS mean_lag
FROM (
    SELECT led.id_comercio AS leader, follower, direction,
           (SELECT min(later.feed_date - led.feed_date) FROM moves AS later
            WHERE later.id_comercio = follower AND later.productos_ean = led.productos_ean
              AND later.direction = led.direction AND later.feed_date - led.feed_date BETWEEN 1 AND 3) AS lag
    FROM moves AS led JOIN (SELECT DISTINCT id_comercio AS follower, productos_ean FROM counted_days) USING (productos_ean)
    WHERE led.id_comercio != follower
)
GROUP BY ALL
