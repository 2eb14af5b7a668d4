WITH known AS (
    SELECT basket_id, n_items, comercio_bandera_nombre, productos_ean,
           -(max({'day': feed_date, 'negated': -productos_precio_lista})).negated AS price
    FROM basket_items JOIN clean_history USING (productos_ean) JOIN chain_banners USING (id_comercio, id_bandera)
    WHERE received_at <= created_at AND productos_precio_lista > 0
    GROUP BY basket_id, n_items, comercio_bandera_nombre, productos_ean
), totals AS (
    SELECT basket_id, comercio_bandera_nombre, round(sum(price), 2)::DECIMAL(28, 2) AS total_carrito
    FROM known GROUP BY basket_id, comercio_bandera_nombre, n_items HAVING count(*) = n_items
)
SELECT basket_id, count(*) OVER (PARTITION BY basket_id) AS n_chains, comercio_bandera_nombre, total_carrito
FROM totals
QUALIFY row_number() OVER (PARTITION BY basket_id ORDER BY total_carrito, comercio_bandera_nombre) = 1
