WITH both_ways AS (
    SELECT comercio_bandera_nombre, productos_ean, min(productos_precio_lista) AS listed,
           min(list_min(list_filter(
               [productos_precio_lista, productos_precio_unitario_promo1, productos_precio_unitario_promo2],
               lambda price: price > 0))) AS promoted
    FROM chain_prices GROUP BY comercio_bandera_nombre, productos_ean
), totals AS (
    SELECT basket_id, comercio_bandera_nombre AS chain, round(sum(listed), 2)::DECIMAL(28, 2) AS listed,
           round(sum(promoted), 2)::DECIMAL(28, 2) AS promoted
    FROM basket_items JOIN both_ways USING (productos_ean)
    GROUP BY basket_id, chain, n_items HAVING count(*) = n_items
)
SELECT basket_id, first(chain ORDER BY listed, chain) AS list_chain, min(listed) AS list_total,
       first(chain ORDER BY promoted, chain) AS promo_chain, min(promoted) AS promo_total
FROM totals GROUP BY basket_id
