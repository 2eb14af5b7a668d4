SELECT row_number() OVER (ORDER BY total_carrito, comercio_bandera_nombre)::INT AS position, *
FROM (
    SELECT comercio_bandera_nombre, round(sum(precio_minimo), 2)::DECIMAL(28, 2) AS total_carrito,
           count(*) AS productos_encontrados
    FROM best_prices JOIN default_basket USING (productos_ean)
    GROUP BY ALL HAVING count(*) = 3
)
