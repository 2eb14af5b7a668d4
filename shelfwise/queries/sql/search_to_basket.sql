WITH candidates AS (
    SELECT DISTINCT phrase, productos_ean
    FROM (SELECT unnest(['leche entera', 'café molido', 'yerba mate']) AS phrase)
    JOIN spellings ON contains(lower(productos_descripcion), phrase)
), chosen AS (
    SELECT phrase, productos_ean FROM candidates LEFT JOIN best_prices USING (productos_ean)
    GROUP BY phrase, productos_ean
    QUALIFY row_number() OVER (PARTITION BY phrase ORDER BY count(precio_minimo) DESC, productos_ean) = 1
), itemised AS (
    SELECT comercio_bandera_nombre, round(sum(precio_minimo) OVER chain, 2)::DECIMAL(28, 2) AS total_carrito,
           phrase, productos_ean, precio_minimo
    FROM chosen JOIN best_prices USING (productos_ean)
    WINDOW chain AS (PARTITION BY comercio_bandera_nombre)
    QUALIFY count(DISTINCT productos_ean) OVER chain = 3
)
SELECT dense_rank() OVER (ORDER BY total_carrito, comercio_bandera_nombre)::INT AS position, * FROM itemised
