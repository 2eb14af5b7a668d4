SELECT id_comercio, id_bandera, id_sucursal, productos_ean, min(feed_date) AS first_date, max(feed_date) AS last_date,
       count(*) AS n_days, max(1 - promo_price::DOUBLE / productos_precio_lista::DOUBLE) AS deepest_discount
FROM (
    SELECT *, day_no - row_number() OVER (
                  PARTITION BY id_comercio, id_bandera, id_sucursal, productos_ean ORDER BY feed_date) AS spell
    FROM (
        SELECT *, productos_precio_unitario_promo1 AS promo_price, row_number() OVER (
                      PARTITION BY id_comercio, id_bandera, id_sucursal, productos_ean ORDER BY feed_date) AS day_no
        FROM counted_days
    )
    WHERE promo_price > 0 AND promo_price < productos_precio_lista
)
GROUP BY id_comercio, id_bandera, id_sucursal, productos_ean, spell
