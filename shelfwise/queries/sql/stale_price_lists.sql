WITH days AS (
    SELECT *, last(productos_precio_lista ORDER BY feed_date) OVER listing AS latest_price
    FROM counted_days WINDOW listing AS (PARTITION BY id_comercio, id_bandera, id_sucursal, productos_ean)
), marked AS (
    SELECT *, max(feed_date) FILTER (productos_precio_lista != latest_price) OVER listing AS last_other_date
    FROM days WINDOW listing AS (PARTITION BY id_comercio, id_bandera, id_sucursal, productos_ean)
), listings AS (
    SELECT id_comercio, id_bandera, id_sucursal, productos_ean,
           count(*) FILTER (last_other_date IS NULL OR feed_date > last_other_date) AS n_days
    FROM marked GROUP BY ALL
)
SELECT id_comercio, id_bandera, id_sucursal, count(*) AS n_listings, count(*) FILTER (n_days >= 14) AS n_stale,
       n_stale / n_listings AS stale_share
FROM listings GROUP BY id_comercio, id_bandera, id_sucursal
