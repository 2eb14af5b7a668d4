SELECT id_comercio, id_bandera, id_sucursal, productos_ean, feed_date,
       lag(productos_precio_lista) OVER listing AS previous_price, productos_precio_lista, promo_price,
       (previous_price - promo_price)::DECIMAL(18, 4) AS real_saving
FROM (
    SELECT *, productos_precio_unitario_promo1 AS promo_price,
           coalesce(promo_price > 0 AND promo_price < productos_precio_lista, false) AS promoted
    FROM counted_days
)
WINDOW listing AS (PARTITION BY id_comercio, id_bandera, id_sucursal, productos_ean ORDER BY feed_date)
QUALIFY promoted AND NOT lag(promoted) OVER listing AND productos_precio_lista > previous_price
