SELECT id_comercio, id_bandera, id_sucursal, sum(price)::DECIMAL(28, 4) AS exact_total,
       round(sum(price), 2)::DECIMAL(28, 2) AS total_carrito
FROM store_prices GROUP BY ALL
