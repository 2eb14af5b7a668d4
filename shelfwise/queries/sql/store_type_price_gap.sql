SELECT banner.comercio_bandera_nombre, store_type, count(DISTINCT [id_comercio, id_bandera, id_sucursal]) AS n_stores,
       count(*) AS n_prices, count(*) FILTER (price = precio_minimo) AS n_at_best,
       geomean(price::DOUBLE / precio_minimo::DOUBLE) AS gap
FROM store_prices
JOIN chain_banners banner USING (id_comercio, id_bandera)
JOIN best_prices best USING (productos_ean)
LEFT JOIN (
    SELECT id_comercio, id_bandera, id_sucursal, min(nullif(lower(trim(sucursales_tipo, ' ')), '')) AS store_type
    FROM clean_stores GROUP BY ALL
) USING (id_comercio, id_bandera, id_sucursal)
WHERE banner.comercio_bandera_nombre IS NOT DISTINCT FROM best.comercio_bandera_nombre
GROUP BY banner.comercio_bandera_nombre, store_type
