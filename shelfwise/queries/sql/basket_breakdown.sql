SELECT basket_id, item_pos::INT AS item_pos, productos_ean, winner.comercio_bandera_nombre, precio_minimo, lowest_anywhere
FROM basket_items
JOIN basket_winners winner USING (basket_id)
JOIN best_prices best USING (productos_ean)
JOIN (SELECT productos_ean, min(precio_minimo) AS lowest_anywhere FROM best_prices GROUP BY ALL) USING (productos_ean)
WHERE winner.comercio_bandera_nombre IS NOT DISTINCT FROM best.comercio_bandera_nombre
