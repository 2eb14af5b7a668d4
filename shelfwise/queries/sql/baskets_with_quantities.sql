WITH packs AS (
    SELECT basket_id, list_count(eans) AS n_packs, unnest(eans) AS productos_ean FROM (SELECT DISTINCT * FROM baskets)
), totals AS (
    SELECT basket_id, n_packs, comercio_bandera_nombre, round(sum(precio_minimo), 2)::DECIMAL(28, 2) AS total_carrito
    FROM packs JOIN best_prices USING (productos_ean)
    GROUP BY basket_id, n_packs, comercio_bandera_nombre HAVING count(*) = n_packs
)
SELECT basket_id, n_packs, count(*) OVER (PARTITION BY basket_id) AS n_chains, comercio_bandera_nombre, total_carrito
FROM totals
QUALIFY row_number() OVER (PARTITION BY basket_id ORDER BY total_carrito, comercio_bandera_nombre) = 1
