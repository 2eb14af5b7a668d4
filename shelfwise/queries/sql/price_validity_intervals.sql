WITH days AS (
    SELECT *, row_number() OVER (PARTITION BY id_comercio, id_bandera, id_sucursal, productos_ean ORDER BY feed_date)
            - row_number() OVER (PARTITION BY id_comercio, id_bandera, id_sucursal, productos_ean, productos_precio_lista
                                 ORDER BY feed_date) AS run
    FROM counted_days
), runs AS (
    SELECT id_comercio, id_bandera, id_sucursal, productos_ean, productos_precio_lista, run,
           min(feed_date) AS valid_from, count(*) AS n_days
    FROM days GROUP BY ALL
)
SELECT id_comercio, id_bandera, id_sucursal, productos_ean, valid_from, lead(valid_from) OVER listing AS valid_to,
       productos_precio_lista, lag(productos_precio_lista) OVER listing AS previous_price, n_days
FROM runs
WINDOW listing AS (PARTITION BY id_comercio, id_bandera, id_sucursal, productos_ean ORDER BY valid_from)
