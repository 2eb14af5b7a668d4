SELECT row_number() OVER (ORDER BY total_carrito, comercio_bandera_nombre)::INT AS position, *
FROM (
    SELECT comercio_bandera_nombre, round(sum(price), 2)::DECIMAL(28, 2) AS total_carrito,
           count(*) AS productos_encontrados
    FROM (
        SELECT comercio_bandera_nombre, productos_ean, min(productos_precio_lista) AS price
        FROM prices_against_median JOIN chain_banners USING (id_comercio, id_bandera)
        JOIN default_basket USING (productos_ean)
        WHERE direction IS NULL GROUP BY ALL
    )
    GROUP BY ALL HAVING count(*) = 3
)
