SELECT row_number() OVER (ORDER BY total_carrito, id_comercio, id_bandera, id_sucursal) AS position, *,
       (total_carrito - min(total_carrito) OVER ())::DECIMAL(28, 2) AS above_cheapest
FROM (
    SELECT id_comercio, id_bandera, id_sucursal, round(sum(price), 2)::DECIMAL(28, 2) AS total_carrito
    FROM store_prices JOIN default_basket USING (productos_ean)
    GROUP BY ALL HAVING count(*) = 3
)
