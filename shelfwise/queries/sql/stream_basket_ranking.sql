WITH lowest AS (
    SELECT comercio_bandera_nombre, productos_ean, min(productos_precio_lista) AS price
    FROM current_rows JOIN default_basket USING (productos_ean) JOIN chain_banners USING (id_comercio, id_bandera)
    GROUP BY ALL
), totals AS (
    SELECT comercio_bandera_nombre, round(sum(price), 2)::DECIMAL(28, 2) AS total_carrito
    FROM lowest GROUP BY ALL HAVING count(*) = 3
)
SELECT row_number() OVER (ORDER BY total_carrito, comercio_bandera_nombre)::INT AS position, * FROM totals
