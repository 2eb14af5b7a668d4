SELECT comercio_bandera_nombre, productos_ean, precio_minimo,
       count(DISTINCT store) AS n_stores,
       count(DISTINCT store) FILTER (productos_precio_lista = precio_minimo) AS n_stores_at_minimum
FROM (
    SELECT *, min(productos_precio_lista) OVER (PARTITION BY comercio_bandera_nombre, productos_ean) AS precio_minimo,
           CASE WHEN id_sucursal IS NOT NULL THEN [id_comercio, id_bandera, id_sucursal] END AS store
    FROM chain_prices
)
GROUP BY ALL
