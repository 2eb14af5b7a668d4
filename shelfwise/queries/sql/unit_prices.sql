SELECT productos_ean, productos_descripcion, precio_minimo, measure, quantity,
       precio_minimo::DOUBLE / quantity AS unit_price
FROM (
    SELECT productos_ean, productos_descripcion, min(productos_precio_lista) AS precio_minimo
    FROM usable_prices WHERE productos_descripcion IS NOT NULL GROUP BY ALL
)
LEFT JOIN pack_sizes USING (productos_descripcion)
