WITH numbered AS (
    SELECT comercio_bandera_nombre AS chain, row_number() OVER (ORDER BY comercio_bandera_nombre) AS number
    FROM (SELECT DISTINCT comercio_bandera_nombre FROM best_prices)
), grid AS (
    SELECT basket_id, n_items, item.productos_ean, chain, number, precio_minimo AS price
    FROM basket_items item JOIN numbered ON true
    LEFT JOIN best_prices best
        ON best.productos_ean = item.productos_ean AND best.comercio_bandera_nombre IS NOT DISTINCT FROM chain
), pairs AS (
    SELECT basket_id, a.chain AS chain_a, b.chain AS chain_b,
           round(sum(least(a.price, b.price)), 2)::DECIMAL(28, 2) AS pair_total
    FROM grid a JOIN grid b USING (basket_id, n_items, productos_ean)
    WHERE a.number < b.number
    GROUP BY basket_id, n_items, chain_a, chain_b HAVING count(least(a.price, b.price)) = n_items
)
SELECT basket_id, chain_a, chain_b, pair_total, total_carrito AS single_total
FROM pairs LEFT JOIN basket_winners USING (basket_id)
WHERE total_carrito IS NULL OR pair_total < total_carrito
QUALIFY row_number() OVER (PARTITION BY basket_id ORDER BY pair_total, chain_a, chain_b) = 1
