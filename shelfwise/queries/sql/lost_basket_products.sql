WITH lacking AS (
    SELECT basket_id, chain.comercio_bandera_nombre, item.productos_ean
    FROM basket_items item JOIN (SELECT DISTINCT comercio_bandera_nombre FROM chain_banners) chain ON n_items > 1
    ANTI JOIN best_prices best ON best.productos_ean = item.productos_ean
        AND best.comercio_bandera_nombre IS NOT DISTINCT FROM chain.comercio_bandera_nombre
    QUALIFY count(*) OVER (PARTITION BY basket_id, chain.comercio_bandera_nombre) = 1
)
SELECT comercio_bandera_nombre, productos_ean, count(*) AS n_baskets,
       count(*) FILTER (basket_id NOT IN (SELECT basket_id FROM basket_totals)) AS n_unserved
FROM lacking GROUP BY comercio_bandera_nombre, productos_ean
