WITH lowest AS (
    SELECT feed_date, comercio_bandera_nombre, productos_ean, min(productos_precio_lista) AS price
    FROM counted_days JOIN default_basket USING (productos_ean) JOIN chain_banners USING (id_comercio, id_bandera)
    GROUP BY ALL
), totals AS (
    SELECT feed_date, comercio_bandera_nombre, round(sum(price), 2)::DECIMAL(28, 2) AS total_carrito
    FROM lowest GROUP BY ALL HAVING count(*) = 3
)
SELECT feed_date,
       row_number() OVER (PARTITION BY feed_date ORDER BY total_carrito, comercio_bandera_nombre)::INT AS position,
       comercio_bandera_nombre, total_carrito,
       lag(total_carrito) OVER (PARTITION BY comercio_bandera_nombre ORDER BY feed_date) AS previous_total
FROM totals
